"""Jobs over a folder of tables: each function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds one Parquet table per name (``search_pages.parquet`` ...).
The functions only wire tables to the operators in ``litspark.operators``.
"""
