-- uses: listed_files
SELECT file_path, table_name, file_date, folder_date,
    CASE WHEN file_date IS NULL THEN 'bad_name' WHEN folder_date IS NULL THEN 'bad_folder'
        WHEN file_date <> folder_date THEN 'misplaced' WHEN size_bytes <= 0 THEN 'empty' ELSE 'ok' END AS verdict
FROM listed_files
