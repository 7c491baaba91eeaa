-- Expression: when item was published, in UTC. The session's time zone must be UTC for text that names none.
make_timestamp(epoch_us(TRY_CAST(item ->> '$.snippet.publishedAt' AS TIMESTAMPTZ)))
