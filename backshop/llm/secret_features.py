"""Extract candidate secrets from text, and compute the features that separate real secrets from false positives."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

# Words common in code, configuration and placeholders. Random strings have low dictionary coverage.
DICTIONARY = frozenset("""
    access account add admin api app application array auth base bearer buffer build cache call change check class
    client code column com config connection content context count create credential data date debug default delete
    demo dev doc dummy element email env error event example factory fake false field file filter format from
    function get github handler header here hidden home host html http image import index info input insert instance
    item java json key lib link list load local log mail main manager map max message method min model module name
    new node none null number object old option org output page param parse pass password path placeholder please
    post private process property provider public python query read redacted release remove replace report request
    required response result sample secret server service session set setting size source src start state static
    string system table test text the this time todo token true type undefined update url user util value var
    version view web with word write www your
    """.split())

# Context keywords and path fragments that make a secret more or less likely.
_SECRET_KEYWORDS = re.compile(
    "passw|pwd|passphrase|secret|token|api.?key|access.?key|private.?key|credential|bearer|auth"
)
_NON_SECRET_KEYWORDS = re.compile(
    r"commit|sha\d|md5|hash|checksum|digest|etag|uuid|version|revision|public|(?<![a-z])id\b"
)
_SAMPLE_PATH = re.compile("test|example|sample|fixture|doc|lock")
_SETTINGS_PATH = re.compile("env|conf|secret|deploy")

# Key prefixes used by well-known services.
_KNOWN_KEY_PATTERN = re.compile(
    r"A[KS]IA[0-9A-Z]{16}|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|eyJ|-----BEGIN"
)

CONTEXT_CHARS = 40
_NAME_CHARS = 16

_CANDIDATE_PATTERN = re.compile(
    r"""
    (-----BEGIN[A-Z ]{1,20}PRIVATE\ KEY(?:\ BLOCK)?-----
      (?: [^-]*+(?:-(?!----)[^-]*+)*+-----END[A-Z ]{1,20}PRIVATE\ KEY(?:\ BLOCK)?-----
        | (?:\s++[A-Za-z0-9+/=]{16,}+)++ ))                               # a private key, whole or cut off
    | ://[^\s:/@]{0,64}+:([^\s/@]{4,}+)(?=@)                              # the password in a URL
    | [=:](?!//)[ \t]{0,3}["']?+([^\s"'`,;&=:]{6,}+={0,2}+)(?![\w:]|\ ?=|(?<==)["'][^\s,;])  # an assigned value
    | (?<![\w+/-])(?=[\w+/-]{16})(?=[a-z_+/-]*+(?:\d|[A-Z][a-z_+/-]*+[A-Z\d]))  # a long token that is no plain word
      ([\w+/-]++(?:\.[\w-]{10,}+)*+(?:={1,2}+(?![\w"']))?+)
    """,
    re.VERBOSE | re.ASCII,
)
# Match an entire quoted value assigned to a credential name, regardless of the characters it contains.
_QUOTED_VALUE_PATTERN = re.compile(
    r"""[=:][ \t]{0,3}+(?:"((?:[^"\\\n]|\\.){6,}+)"|'((?:[^'\\\n]|\\.){6,}+)')"""
)
_CREDENTIAL_NAME_PATTERN = re.compile(
    r"""(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|key)["']?[ \t]{0,3}\Z"""
)
# Cheap prefilter to skip plain prose: any text containing a candidate matches this pattern.
_PREFILTER_PATTERN = re.compile(r"[=:\d]|[A-Z][a-z_+/-]*+[A-Z]", re.ASCII)


class Finding(NamedTuple):
    """A candidate secret, the context before and after it on the same line, and its file path."""

    value: str
    before: str
    after: str
    path: str


def find_candidates(text: str, path: str) -> Iterator[tuple[int, Finding]]:
    """Yield `(start, finding)` for each candidate, ordered by offset.

    A quoted candidate may contain other candidates. Most candidates are false positives.
    """
    if _PREFILTER_PATTERN.search(text):
        quoted_matches = (
            match
            for match in _QUOTED_VALUE_PATTERN.finditer(text)
            if _follows_credential_name(text, match.start())
        )
        for start, end in sorted(
            {
                match.span(match.lastindex)
                for match in (*_CANDIDATE_PATTERN.finditer(text), *quoted_matches)
            }
        ):
            before = text[max(start - CONTEXT_CHARS, 0) : start]
            after = text[end : end + CONTEXT_CHARS]
            yield start, Finding(
                text[start:end],
                before.rpartition("\n")[2],
                after.partition("\n")[0],
                path,
            )


def features(finding: Finding, dictionary: frozenset[str]) -> list[float]:
    """Compute a feature vector from length, entropy, character statistics, dictionary coverage, path and context."""
    value, before, after, path = finding.value, *(
        field.lower() for field in finding[1:]
    )
    length = max(len(value), 1)
    char_classes = [_character_class(c) for c in value]
    name_context = before[-_NAME_CHARS:]
    return [
        length,
        -sum(n / length * math.log2(n / length) for n in Counter(value).values()),
        *(
            char_classes.count(char_class) / length
            for char_class in ("digit", "upper", "lower", "other")
        ),
        sum(c in "0123456789abcdefABCDEF" for c in value) / length,
        sum(c in "aeiouAEIOU" for c in value) / length,
        sum(a != b for a, b in pairwise(char_classes)) / length,
        sum(ord(b) - ord(a) in (0, 1) for a, b in pairwise(value)) / length,
        any(c in "{}<>()[]" for c in value),
        value.count(" ") / length,
        _count_dictionary_chars(value.lower(), dictionary) / length,
        bool(_KNOWN_KEY_PATTERN.match(value)),
        bool(_SAMPLE_PATH.search(path)),
        bool(_SETTINGS_PATH.search(path)),
        before.rstrip("\"' \t").endswith(("=", ":")),
        before.endswith(":") and after.startswith("@"),
        bool(_SECRET_KEYWORDS.search(name_context)),
        bool(_NON_SECRET_KEYWORDS.search(name_context)),
        len(_SECRET_KEYWORDS.findall(f"{before} {after}"))
        - len(_NON_SECRET_KEYWORDS.findall(f"{before} {after}")),
    ]


def _follows_credential_name(text: str, end: int) -> bool:
    return bool(_CREDENTIAL_NAME_PATTERN.search(text[max(end - _NAME_CHARS, 0) : end]))


def _character_class(character: str) -> str:
    if character.isalpha():
        return "upper" if character.isupper() else "lower"
    return "digit" if character.isdigit() else "other"


def _count_dictionary_chars(value: str, dictionary: frozenset[str]) -> int:
    """Count the characters covered by dictionary words of 3 to 12 letters, using greedy longest-match."""
    covered = offset = 0
    while offset < len(value):
        lengths = range(min(12, len(value) - offset), 2, -1)
        match_length = next(
            (
                length
                for length in lengths
                if value[offset : offset + length] in dictionary
            ),
            0,
        )
        covered, offset = covered + match_length, offset + (match_length or 1)
    return covered
