"""Jobs over a folder of input tables: one ``(spark, root)`` function per query, the
end-to-end builds that write tables, and DuckDB reference SQL (``*_sql`` modules) that
states what each query returns."""
