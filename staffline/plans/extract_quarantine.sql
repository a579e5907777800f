-- Extract lines with at least one value that fails its type.
SELECT source_file, line_number, bad_columns FROM /*TYPED_EXTRACT*/ te WHERE len(bad_columns) > 0
