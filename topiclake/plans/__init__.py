"""Jobs: each is a function of (spark, tables_dir) returning a DataFrame.

``tables_dir`` is a folder holding one table per topic log (see
:data:`topiclake.schemas.TOPIC_TABLES`) and the ``group_commits`` table.
"""
