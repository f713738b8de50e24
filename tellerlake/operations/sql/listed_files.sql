-- The landing inventory, with the table and date of each well-formed name.
SELECT *,
    CASE WHEN regexp_full_match(filename, '(?s).+_[0-9]{8}\.parquet') AND right(filename, 16) NOT LIKE '0000%'
        THEN try_strptime(right(filename, 16), '%Y%m%d.parquet')::DATE END AS file_date,
    CASE WHEN file_date IS NOT NULL THEN regexp_replace(filename, '_[0-9]{8}\.parquet$', '') END AS table_name,
    CASE WHEN regexp_full_match(folder, '[0-9]{8}') AND folder NOT LIKE '0000%'
        THEN try_strptime(folder, '%Y%m%d')::DATE END AS folder_date
FROM landing_files
