"""Operations that prepare text corpora for training language models.

Each module holds one operation on a table of documents (``doc_id``,
``text`` and further columns); ``queries`` applies them to stored tables.
Nothing outside this subpackage imports it.
"""
