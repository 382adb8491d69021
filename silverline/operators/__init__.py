"""Generic ``DataFrame -> DataFrame`` steps that know nothing about retail."""

from silverline.operators.columns import derive, flatten, keep_positive, stamp
from silverline.operators.dedup import deduplicate, survivors_with_copies
from silverline.operators.grouping import count_by_value, summarize
from silverline.operators.ordering import sort_by, top_k, top_k_per_group

__all__ = [
    "count_by_value",
    "deduplicate",
    "derive",
    "flatten",
    "keep_positive",
    "sort_by",
    "stamp",
    "summarize",
    "survivors_with_copies",
    "top_k",
    "top_k_per_group",
]
