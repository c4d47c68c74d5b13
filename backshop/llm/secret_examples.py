"""Synthetic training data for use until reviewed findings are available. All values are random, not real credentials."""

import random
import string
import uuid

from backshop.llm.secret_features import CONTEXT_CHARS, DICTIONARY, Finding

_HEX = "0123456789abcdef"
_BASE32 = string.ascii_uppercase + "234567"
_BASE62 = string.ascii_letters + string.digits
_PREFIXES = ("ghp_", "gho_", "glpat-", "xoxb-", "sk_live_", "sk-", "AIza", "eyJ")
_SECRET_NAMES = "password passwd pwd DB_PASSWORD secret client_secret token auth_token apiKey access_key".split()
_OTHER_NAMES = "commit sha256 md5 checksum etag id request_id uuid version name path class title ref file note".split()
_ASSIGNMENTS = (
    "{}=|",
    "{} = |",
    '{} = "|"',
    "{}='|'",
    "{}: |",
    '"{}": "|",',
    "export {}=|",
    "?{}=|&page=2",
)
_PATHS = (
    "",
    "",
    "web",
    "notes.txt",
    "src/app.py",
    ".env",
    "deploy/config.yml",
    "docs/guide.md",
    "tests/data.json",
)


class _ExampleGenerator:
    """Generates synthetic values and their surrounding context."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.words = sorted(DICTIONARY)

    def chars(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self.random.choices(alphabet, k=self.random.randint(min_length, max_length))
        )

    def one_of(self, *options: str) -> str:
        return self.random.choice(options)

    def word(self, max_syllables: int = 3) -> str:
        syllables = range(self.random.randint(1 + max_syllables // 3, max_syllables))
        return "".join(
            self.chars("bcdfghlmnprstw", 1, 3) + self.chars("aeiou", 1, 1)
            for _ in syllables
        )

    def prose(self) -> str:
        words = (
            self.one_of(self.word(), self.word(), "the", "of")
            for _ in range(self.random.randint(0, 6))
        )
        return " ".join(words)

    def phrase(self, separator: str) -> str:
        return separator.join(
            self.random.choices(self.words, k=self.random.randint(2, 5))
        )

    def noise(self) -> str:
        return self.chars(
            self.one_of(_HEX, _HEX, _HEX.upper(), _BASE62, _BASE62 + "+/"), 12, 64
        )

    def password(self) -> str:
        pronounceable = (
            self.word(4).title()
            + self.chars(string.digits, 1, 4)
            + self.chars("!#$", 0, 1)
        )
        return self.one_of(
            self.chars(_BASE62 + "!#$%*", 8, 20),
            self.chars(_BASE62.lower(), 8, 20),
            pronounceable,
        )

    def punctuated_password(self) -> str:
        symbols = self.chars("&;:=,@^/()<]~ ", 1, 3)
        return "".join(
            self.chars(_BASE62, 2, 9) + symbol for symbol in symbols
        ) + self.chars(_BASE62, 5, 12)

    def message(self) -> str:
        return f"{self.phrase(' ')} {self.prose()}".strip().capitalize() + self.chars(
            ".:!", 0, 1
        )

    def quoted_login(self) -> str:
        return self.one_of(
            *(template for template in _ASSIGNMENTS if template[-1] in "\"',")
        ).format(self.one_of(*_SECRET_NAMES))

    def issued_key(self) -> str:
        key_type = self.one_of(
            "PRIVATE KEY",
            "RSA PRIVATE KEY",
            "OPENSSH PRIVATE KEY",
            "PGP PRIVATE KEY BLOCK",
        )
        body = self.chars(_BASE62 + "+/", 16, self.random.choice([32, 400]))
        pem_block = f"-----BEGIN {key_type}-----\n{body}\n-----END {key_type}-----"
        prefixed_key = self.one_of(*_PREFIXES) + self.chars(_BASE62, 20, 60)
        aws_key = "AKIA" + self.chars(_BASE32, 16, 16)
        return self.one_of(prefixed_key, prefixed_key, aws_key, aws_key, pem_block)

    def placeholder(self) -> str:
        name = self.phrase("_")
        mask = self.one_of("x", "X", "*", "0") * self.random.randint(8, 36)
        references = (
            f"${{{name.upper()}}}",
            f"<{name}>",
            f"{name}()",
            f"your_{name}_here",
            self.phrase("."),
        )
        literals = (
            self.one_of(*self.words),
            self.word(5),
            self.one_of(*_PREFIXES) + self.one_of(mask, name),
        )
        return self.one_of(
            *references, *literals, mask, string.ascii_lowercase[: len(mask)]
        )

    def identifier(self) -> str:
        names = (
            self.phrase(" ").title().replace(" ", ""),
            self.phrase("_").upper(),
            *map(self.phrase, "/-"),
        )
        random_uuid = str(uuid.UUID(int=self.random.getrandbits(128)))
        long_word = self.word(9)
        numbered_name = self.one_of(*names, long_word, long_word.upper()) + self.chars(
            string.digits, 0, 3
        )
        return self.one_of(
            numbered_name, numbered_name, random_uuid, self.chars(string.digits, 8, 20)
        )

    def assigned(self, names: list[str]) -> str:
        return self.one_of(*_ASSIGNMENTS).format(self.one_of(*names))

    def login(self) -> str:
        """Return a context template for a credential, with `|` as the placeholder for the value."""
        header_or_url = self.one_of(
            "Authorization: Bearer |",
            f"postgres://{self.word()}:|@{self.word()}.example/db",
        )
        return (
            self.assigned(_SECRET_NAMES)
            if self.random.random() < 0.8
            else header_or_url
        )

    def finding(self, value: str, template: str) -> Finding:
        """Build a finding from a value and a template embedded in random prose, with occasional keywords as noise."""
        prefix, suffix = (
            self.one_of(*_SECRET_NAMES, *_OTHER_NAMES) * (self.random.random() < 0.2)
            for _ in range(2)
        )
        before, after = (
            f"{prefix} is in all of the {self.prose()} {template} {self.prose()} {suffix}".split(
                "|"
            )
        )
        return Finding(
            value, before[-CONTEXT_CHARS:], after[:CONTEXT_CHARS], self.one_of(*_PATHS)
        )


def generate_training_findings(
    per_kind: int = 400, seed: int = 0
) -> list[tuple[Finding, bool]]:
    """Generate `(finding, is_secret)` pairs for nine kinds of findings.

    Random strings are secrets in a credential context and digests otherwise. Keys in a known service format
    are secrets in any context. Placeholders, identifiers and messages are always negative examples.
    """
    gen, examples = _ExampleGenerator(seed), []
    for _ in range(per_kind):
        neutral_templates = [
            gen.one_of(
                "|", gen.assigned(_OTHER_NAMES), f"{gen.one_of(*_OTHER_NAMES)} |"
            )
            for _ in range(3)
        ]
        examples += [
            (gen.finding(gen.noise(), gen.login()), True),
            (gen.finding(gen.password(), gen.login()), True),
            (gen.finding(gen.punctuated_password(), gen.quoted_login()), True),
            (gen.finding(gen.message(), gen.quoted_login()), False),
            (
                gen.finding(
                    gen.issued_key(), gen.one_of("|", gen.login(), neutral_templates[0])
                ),
                True,
            ),
            (gen.finding(gen.noise(), neutral_templates[1]), False),
            (gen.finding(gen.identifier(), neutral_templates[2]), False),
            (gen.finding(gen.placeholder(), gen.login()), False),
            (
                gen.finding(
                    gen.one_of(gen.placeholder(), gen.password()),
                    gen.assigned(_OTHER_NAMES),
                ),
                False,
            ),
        ]
    return examples
