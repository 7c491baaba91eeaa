"""Group near-duplicate documents by SimHash: texts that share most shingles get fingerprints a few bits apart."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelmart.llm.arrays import sizes_to_offsets, concat_ranges
from reelmart.llm.hamming import find_spanning_edges
from reelmart.llm.texts import NON_WHITESPACE, TokenizedTexts, map_texts
from reelmart.operators.components import connected_components
from reelmart.operators.lookups import join_narrow_lookup
from reelmart.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64 bits, as a signed number, that are set in over half of the XXH64 hashes of a text's shingles.

    Words end at ASCII white space and have A-Z lower-cased. Repeated shingles count each time. A text of fewer words
    than a shingle is one shingle, and a null or blank one has the fingerprint 0.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """For each document its `doc_id`, `fingerprint` and `component_id`: the smallest id that links lead to.

    Fingerprints link at `max_distance` differing bits or fewer. Only 16 bytes of a document are shuffled, and equal
    fingerprints are searched once, so a group of copies may be of any size.

    Null and empty texts form a group like any other, and long ones are hashed whole. A repeated row is returned as
    often as it came. A row without an id links nothing and has no component. Other columns are ignored, and an empty
    table gives an empty result.
    """
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    prints = materialize(documents.select(F.col("doc_id").cast("long"), fingerprint))
    distinct = prints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("id"), F.count("doc_id").alias("copies")
    )
    points = materialize(distinct.dropna(subset="id"))
    # Ids pack so well in Parquet that millions of them would pass for a table small enough to broadcast.
    linked = (
        connected_components(find_spanning_edges(points, max_distance))
        .toDF("id", "component")
        .hint("merge")
    )

    in_groups = points.join(linked, "id", "left").filter(
        F.col("component").isNotNull() | (F.col("copies") > 1)
    )
    groups = materialize(
        in_groups.select(
            "fingerprint", F.coalesce("component", "id").alias("component")
        )
    )
    component = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")
    ).alias("component_id")
    return join_narrow_lookup(prints, groups, "fingerprint", row_id="doc_id").select(
        "doc_id", "fingerprint", component
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Of each of the `near_duplicate_groups` the document with the smallest id, with all its columns.

    Rows that share an id are one document, of which one row stays. Rows without an id all stay.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance).dropna(
        subset="doc_id"
    )
    leads = (F.max("component_id") == F.col("doc_id")).alias("leads")
    ids = groups.groupBy("doc_id").agg(leads, F.count("*").alias("rows"))
    surplus = materialize(
        ids.filter(~F.col("leads") | (F.col("rows") > 1)).select("doc_id", "leads")
    )
    single = documents.join(
        surplus, documents["doc_id"] == surplus["doc_id"], "left_anti"
    )
    repeated = surplus.filter("leads")
    if repeated.isEmpty():
        return single
    rows_of_repeated = documents.join(
        repeated, documents["doc_id"] == repeated["doc_id"], "left_semi"
    )
    return single.union(rows_of_repeated.dropDuplicates(["doc_id"]))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts.of(texts, NON_WHITESPACE)
    widths = np.minimum(words.counts, shingle_words)
    shingles = (words.counts - widths + 1) * (widths > 0)
    first_words = concat_ranges(words.offsets[:-1], shingles)

    # With all words joined by single spaces, every shingle is a stretch of the same bytes.
    together = pa.LargeListArray.from_arrays([0, len(words.values)], words.values)
    joined = (
        pc.binary_join(together, pa.scalar(" ", words.values.type))
        .cast(pa.large_binary())[0]
        .as_py()
    )
    begins = sizes_to_offsets(words.ends - words.starts + 1)
    stretches = zip(
        begins[first_words].data,
        (begins[first_words + np.repeat(widths, shingles)] - 1).data,
    )
    hashes = np.fromiter(
        (xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in stretches),
        np.uint64,
        len(first_words),
    )

    voting = np.flatnonzero(shingles)
    firsts = sizes_to_offsets(shingles)[voting]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        votes = np.add.reduceat((hashes >> bit) & 1, firsts)
        fingerprints[voting[2 * votes > shingles[voting]]] |= np.uint64(1 << bit)
    return pa.array(fingerprints.view(np.int64))
