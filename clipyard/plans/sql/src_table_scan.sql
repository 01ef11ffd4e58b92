-- uses: stored_columns, stored_values
SELECT table_name, column_name, count(stored_values.column_name) AS row_count,
       row_count - count(text) AS null_count, count(DISTINCT text) AS distinct_count
FROM stored_columns LEFT JOIN stored_values USING (table_name, column_name)
GROUP BY table_name, column_name
