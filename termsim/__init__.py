"""termsim: term weighting and term similarity on Spark DataFrames.

Turns corpus lines (``<doc_id> <term> <term> ...``) into term counts,
inverted indexes, TF-IDF weights and term vectors, and ranks terms such as
tagged genes and diseases by cosine similarity to a query term.
"""

from termsim.operators.corpus import (
    corpus_size,
    doc_bags,
    doc_frequency,
    doc_lengths,
    document_ids,
    explode_terms,
    parse_documents,
    term_counts,
)
from termsim.operators.similarity import dot_products, rank_terms, similar_terms
from termsim.operators.weights import (
    candidate_vocabulary,
    entity_weights,
    filter_terms,
    inverse_doc_frequency,
    posting_lists,
    query_vector,
    sparse_vectors,
    term_frequency,
    term_norms,
    tfidf,
)
from termsim.sources.lines import read_corpus, read_corpus_lines, read_table

__all__ = [
    "candidate_vocabulary",
    "corpus_size",
    "doc_bags",
    "doc_frequency",
    "doc_lengths",
    "document_ids",
    "dot_products",
    "entity_weights",
    "explode_terms",
    "filter_terms",
    "inverse_doc_frequency",
    "parse_documents",
    "posting_lists",
    "query_vector",
    "rank_terms",
    "read_corpus",
    "read_corpus_lines",
    "read_table",
    "similar_terms",
    "sparse_vectors",
    "term_counts",
    "term_frequency",
    "term_norms",
    "tfidf",
]
