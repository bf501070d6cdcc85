"""Trade pipelines and the jobs that run them over a folder of tables.

Functions named ``*_job`` take ``(spark, tables_dir)``: they read the tables
they need from that folder, run the pipeline and return the result DataFrame
(after writing it, where the job's purpose is to write).
"""
