"""Prepare text corpora for language-model training on Apache Spark.

Operators take DataFrames with ``doc_id`` and ``text`` columns, plus ``source`` where documented.
They process the full text of every row, and return an empty result for empty input.
"""

from foldwise.llm.decontamination import drop_contaminated, find_contamination
from foldwise.llm.fingerprints import likeness, order_minhash
from foldwise.llm.html_extraction import extract_main_text
from foldwise.llm.language_model import ContextMixingModel
from foldwise.llm.line_dedup import remove_boilerplate_lines
from foldwise.llm.mixing import mix_sources
from foldwise.llm.quality import QualityModel
from foldwise.llm.simhash import drop_near_duplicates, near_duplicate_groups
from foldwise.llm.substring_dedup import remove_repeated_passages
from foldwise.llm.token_counts import with_token_counts

__all__ = [
    "ContextMixingModel",
    "QualityModel",
    "drop_contaminated",
    "drop_near_duplicates",
    "extract_main_text",
    "find_contamination",
    "likeness",
    "mix_sources",
    "near_duplicate_groups",
    "order_minhash",
    "remove_boilerplate_lines",
    "remove_repeated_passages",
    "with_token_counts",
]
