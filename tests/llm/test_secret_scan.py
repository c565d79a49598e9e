import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reachpoint.llm import queries
from reachpoint.llm.trigrams import MATCH_ALL, build_postings, trigram_query
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words

# All credentials in this file are fake test values.
FAKE_SECRETS = {
    "assign": "Api_Key' : \"" + "Z" * 12,
    "access": "AKIA" + "Z" * 14,
    "hex": "0f" * 8,
    "private_key": "-----BEGIN EC PRIVATE KEY-----\nZZ-Z\n-----END EC PRIVATE KEY-----",
    "github_token": "ghp_" + "Z" * 36,
    "gitlab_token": "glpat-" + "Z" * 20,
    "slack_token": "xoxb-" + "Z" * 10,
    "stripe_key": "sk_test_" + "Z" * 16,
    "google_key": "AIza" + "Z" * 35,
    "npm_token": "npm_" + "Z" * 36,
    "web_token": "eyJZZZZZZZZ.eyJZZZZZZZZ.ZZZZZZZZ",
    "authorization": "Authorization: Bearer " + "Z" * 16,
    "url_password": "ftp://someone:ZZZ@example.org",
}
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(f"🦉é {secret} and" for secret in FAKE_SECRETS.values()),
    *(secret[:-1] for secret in FAKE_SECRETS.values()),
    "token=token=ZZZZZZ secret=short ſecret=ZZZZZZZZZZZZ",
    " ".join([*generate_words(1, 500_000), *FAKE_SECRETS.values()]),
]


def matches_query(text, query):
    postings = build_postings(pa.array([text]))
    return query == MATCH_ALL or query.evaluate(postings.__contains__, min, max)


regex_atoms = st.sampled_from(
    [*"aBé .", "abc", "[ab]", "[^a]", "[a-z]", r"\d", "(?i:cab)"]
)
regex_patterns = st.recursive(
    regex_atoms,
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{4}", "{2,3}"]),
    ),
    max_leaves=7,
)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.data(), regex_patterns)
def test_every_regex_match_satisfies_trigram_query(data, pattern):
    match = data.draw(
        st.from_regex(re.compile(pattern), fullmatch=True, alphabet="abcABCé1 z")
    )
    assert matches_query(match, trigram_query(pattern))


@pytest.mark.parametrize(
    ("pattern", "candidate", "excluded"),
    [
        ("abcd.*wxyz", "WXYZ bcd abc", "abcd wxy"),
        ("ab(c|de)f", "abd bde def", "abc def"),
        (r"\bapi_?key(?=:)", "apikey", "api key"),
    ],
)
def test_query_excludes_texts_missing_a_required_trigram(pattern, candidate, excluded):
    query = trigram_query(pattern)
    assert matches_query(candidate, query) and not matches_query(excluded, query)
