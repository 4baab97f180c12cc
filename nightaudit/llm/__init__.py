"""Operators that turn a web crawl into training data for language models.

``warc``, ``capture_index``  web archives and a sorted index of their captures
``main_text``                main content extraction from web pages
``classifier``               quality classifier trained on ratings
``fertility``                quality rules based on tokenizer fertility
``line_templates``           boilerplate line removal
``near_duplicates``          near-duplicate document clustering
``sentence_pieces``          SentencePiece encoding and decoding
``packing``                  packing into fixed-length training sequences
``sharding``                 balanced, stable sharding
``top_k``                    exact inner-product search
``queries``                  each operator applied to the tables in a data folder

Documents are rows with ``doc_id bigint`` and ``text string``. Columns added by an operator replace
input columns of the same name; all other columns pass through unchanged.
"""

from nightaudit.session import register_pickle_by_value

register_pickle_by_value(__name__)
