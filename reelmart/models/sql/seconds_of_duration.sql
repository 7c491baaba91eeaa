-- Expression: the seconds in duration_raw.
list_sum(list_transform(
    [{'unit': 'D', 'size': 86400}, {'unit': 'H', 'size': 3600}, {'unit': 'M', 'size': 60}, {'unit': 'S', 'size': 1}],
    lambda part: part.size::BIGINT
        * coalesce(TRY_CAST(regexp_extract(duration_raw, '([0-9]+)' || part.unit, 1) AS INTEGER), 0)
))::BIGINT
