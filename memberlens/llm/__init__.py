"""Operations that prepare text corpora for training language models.

Each module holds one operator over DataFrames; `queries` applies them to a
folder of tables. All of them accept NULLs, empty tables, repeated rows and
extra columns; each docstring says what those give.
"""
