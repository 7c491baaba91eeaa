-- Expression: the count in digits; 0 if absent, null if malformed.
CASE WHEN digits IS NULL THEN 0 WHEN regexp_full_match(digits, '-?[0-9]+') THEN TRY_CAST(digits AS BIGINT) END
