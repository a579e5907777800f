-- Streamed canonical rows: the clean typed lines, manager ids left as read.
SELECT * EXCLUDE (bad_columns) FROM /*TYPED_EXTRACT*/ te WHERE len(bad_columns) = 0
