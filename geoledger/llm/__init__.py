"""Operations for preparing language-model training text: scoring, filtering, dedup, mixing, packing.

Each module holds one operator over a DataFrame of documents; `jobs` applies them to stored tables.
Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. Null texts count as empty everywhere.
"""
