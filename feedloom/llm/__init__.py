"""Operations for preparing language-model training data: near-duplicates, filters,
personal data, tokenization, web archives and sharding.

Every operator takes a DataFrame plus column names and returns its findings keyed by the
caller's id, so extra columns of the input never clash with its own. The functions that
take ``(spark, base_dir)`` apply an operator to the tables below ``base_dir``.
"""
