"""Corpus preprocessing for language model training. The rest of the library doesn't depend on this package."""

from duebook.llm.decontamination import Matching, drop_contaminated, find_leaks
from duebook.llm.fingerprints import Winnowing, compare_texts, with_fingerprints
from duebook.llm.jaccard import drop_near_duplicates, similar_pairs, similarity_classes
from duebook.llm.mixing import Recipe, mix_documents, mix_report
from duebook.llm.quality import QualityModel
from duebook.llm.secret_scan import EfficiencyTest, find_secrets, mask_secrets
from duebook.llm.substring_dedup import remove_repeated_windows
from duebook.llm.suffix_dedup import remove_repeated_passages
from duebook.llm.token_counts import with_token_counts
from duebook.llm.toxicity import ToxicityModel

__all__ = [
    "EfficiencyTest",
    "Matching",
    "QualityModel",
    "Recipe",
    "ToxicityModel",
    "Winnowing",
    "compare_texts",
    "drop_contaminated",
    "drop_near_duplicates",
    "find_leaks",
    "find_secrets",
    "mask_secrets",
    "mix_documents",
    "mix_report",
    "remove_repeated_passages",
    "remove_repeated_windows",
    "similar_pairs",
    "similarity_classes",
    "with_fingerprints",
    "with_token_counts",
]
