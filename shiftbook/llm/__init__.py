"""Training-data preparation: language ID, deduplication, decontamination,
token counts, packing, chat formatting, vector search, WARC and URL rules.

Each module holds one operator that takes and returns DataFrames.
``queries`` applies them to the tables of a folder.
"""
