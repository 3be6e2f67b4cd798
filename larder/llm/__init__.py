"""Operators that prepare a text corpus for training a language model.

Each operator is a DataFrame transformation; ``larder.llm.queries`` applies them to the tables in a
directory. The rest of Larder does not depend on this package.

Document operators require ``doc_id`` (integer) and ``text`` columns and share these conventions:

* Null text is treated as an empty string. Texts are never truncated, regardless of length.
* A null id is valid and ranks last whenever an id is selected.
* Rows with the same id but different text are distinct documents. Rows with the same id and text
  are one document: each row gets that document's result, and deduplication keeps one of them.
* Other columns pass through unchanged, unless an output column of the same name overwrites them.
* Empty input produces an empty result with the usual output schema.
"""
