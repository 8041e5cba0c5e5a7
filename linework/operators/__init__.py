"""DataFrame-to-DataFrame operators built from Spark's own expressions."""

from linework.operators.aggregate import (
    average_by_key,
    count_by_key,
    distinct_lines,
    global_average,
    sorted_values_by_key,
    truncated_mean,
)
from linework.operators.approx import approx_distinct, frequent_items, value_quantiles
from linework.operators.ordering import (
    rank_values,
    pair_report,
    secondary_sort,
    secondary_sort_lexical,
)
from linework.operators.parse import (
    parse_first_pair,
    parse_ints,
    parse_last_pair,
    parse_scores,
    validate_first_pairs,
    validate_last_pairs,
    validate_number_lines,
    validate_score_lines,
)
from linework.operators.roster import bad_ages, select_complete_rows, student_rows
from linework.operators.text import (
    document_frequency,
    extract_identifiers,
    posting_lists,
    postings_text,
    render_postings,
    term_frequency,
    tokenize,
    with_document,
)

__all__ = [
    "approx_distinct",
    "average_by_key",
    "bad_ages",
    "count_by_key",
    "distinct_lines",
    "document_frequency",
    "extract_identifiers",
    "frequent_items",
    "global_average",
    "rank_values",
    "pair_report",
    "parse_first_pair",
    "parse_ints",
    "parse_last_pair",
    "parse_scores",
    "posting_lists",
    "postings_text",
    "render_postings",
    "secondary_sort",
    "secondary_sort_lexical",
    "select_complete_rows",
    "sorted_values_by_key",
    "student_rows",
    "term_frequency",
    "tokenize",
    "truncated_mean",
    "validate_first_pairs",
    "validate_last_pairs",
    "validate_number_lines",
    "validate_score_lines",
    "value_quantiles",
    "with_document",
]
