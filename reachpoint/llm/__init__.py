"""Operators that prepare text corpora and embeddings for training language models.

Requires the `reachpoint[llm]` extra. Nothing else in the library depends on this package.
"""

from reachpoint.llm.approximate_search import (
    VectorIndex,
    approximate_top_k,
    measured_recall,
)
from reachpoint.llm.chat import ChatTemplate, format_chats, maximal_conversations
from reachpoint.llm.exact_search import exact_top_k, quantize
from reachpoint.llm.mixing import SourceMix, cycled_weights
from reachpoint.llm.piece_codec import decode_pieces, encode_pieces
from reachpoint.llm.simhash import drop_near_duplicates, simhash_groups
from reachpoint.llm.substring_dedup import remove_repeated_passages
from reachpoint.llm.toxicity import ToxicityModel, fit_toxicity
from reachpoint.llm.url_filter import drop_blocked, judge_captures
from reachpoint.llm.voters import Voter

__all__ = [
    "ChatTemplate",
    "SourceMix",
    "ToxicityModel",
    "VectorIndex",
    "Voter",
    "approximate_top_k",
    "cycled_weights",
    "decode_pieces",
    "drop_blocked",
    "drop_near_duplicates",
    "encode_pieces",
    "exact_top_k",
    "fit_toxicity",
    "format_chats",
    "judge_captures",
    "maximal_conversations",
    "measured_recall",
    "quantize",
    "remove_repeated_passages",
    "simhash_groups",
]
