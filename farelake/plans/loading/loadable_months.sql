-- The landed files that can be read and have all ten trip columns.
SELECT source_month, size_bytes
FROM landed_files
WHERE list_has_all(
    list_transform(file_columns, lambda entry: entry.column_name),
    (SELECT list(column_name) FROM $trip_column_names)
)
