"""DuckDB reference SQL for identifying export files in the landing zone."""

EXPORT_FILES = """
SELECT path, snapshot_year,
       if(snapshot_year = 2018 AND try(decode(content)) IS NOT NULL, 'UTF-8', 'ISO-8859-1')
           AS encoding,
       octet_length(content) AS n_bytes
FROM (SELECT *, (CASE lower(string_split(path, '/')[-1])
                      WHEN 'campaigns-201612.csv' THEN 2016
                      WHEN 'campaigns-201801.csv' THEN 2018 END)::BIGINT AS snapshot_year
      FROM export_files)
WHERE snapshot_year IS NOT NULL
"""
