"""Synthetic labelled findings to use as training data until a team has triaged its own.

Real credentials cannot be shipped as training data, so these are generated: random values in
credential formats, plus common false positives such as digests, placeholders and identifiers.
Each value is labelled at its insertion offset, whether or not the scan's patterns would match it.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator, Sequence
from itertools import islice
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from demandcast.llm.secret_candidates import Finding

HEX = "0123456789abcdef"
BASE62 = string.ascii_letters + string.digits

# Token prefixes documented by their issuers, and the names and contexts values commonly appear in.
TOKEN_PREFIXES = (
    "AIza",
    "AKIA",
    "ghp_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
)
PASSWORD_NAMES = (
    "pass passcode passphrase passwd password pw pwd requirepass secret".split()
)
KEY_NAMES = (
    "access_key access_token account_key api_key apiKey apikey auth auth_token client_secret"
    " credential encryption_key private_key secret_key signing_key token"
).split()
OTHER_NAMES = (
    "build cache_key checksum commit digest etag fingerprint hash id integrity md5 public_key"
    " request_id revision sha256 uuid version"
).split()
# Name suffixes that indicate credential metadata rather than a credential, and typical values.
METADATA_SUFFIXES = "enabled error expiry field file hint label length name path prompt type url".split()
SETTING_VALUES = (
    "0 8 32 256 3600 false no none null required str string true yes None False".split()
)
CODE_WORDS = (
    "args config env environ get getenv input load options os read request self".split()
)
PROSE_WORDS = (
    "a and be enter for here in invalid is must not of please reset the to your".split()
)
PLACEHOLDER_WORDS = "dummy example fake placeholder sample".split()
SECRET_PATHS = (".env", "deploy/secrets.yaml", "home/.netrc", "config/credentials")
FIXTURE_PATHS = ("tests/fixtures/login.json", "testdata/config.yaml", "mocks/client.js")
OTHER_PATHS = (
    "",
    "src/main.py",
    "config/settings.yaml",
    "docs/setup.md",
    "web/post.html",
)
QUOTED_TEMPLATES = (
    '{} = "{}"',
    "{}='{}'",
    '"{}": "{}",',
    "{}: '{}'",
    "'{}' => '{}',",
    'set_{}("{}")',
)
UNQUOTED_TEMPLATES = (
    "{}: {}",
    "export {}={}",
    "{}   = {}",
    "the {} is {}",
    "--{} {}",
    "<{}>{}</value>",
)
HEADER_TEMPLATES = (
    "Authorization: Bearer {}",
    "bearer {}",
    '"Authorization: Basic {}"',
)
LOGIN_TEMPLATES = (
    "curl -u admin:{}",
    "curl --user app:{}",
    "CREATE USER app IDENTIFIED BY '{}';",
)

# Marks where the value is inserted in a generated line.
_VALUE_MARKER = "\0"


def generate_synthetic_findings(
    spark: SparkSession,
    dictionary: Sequence[str],
    n_findings: int = 8_000,
    seed: int = 0,
) -> DataFrame:
    """Generate labelled findings for ``fit_secret_filter``, with filler words from ``dictionary``."""
    examples = islice(
        _ExampleGenerator(Random(seed), sorted(dictionary)).findings(), n_findings
    )
    rows = [{**finding._asdict(), "is_secret": label} for finding, label in examples]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


class _ExampleGenerator:
    def __init__(self, rng: Random, words: Sequence[str]) -> None:
        self._random = rng
        self._pick = rng.choice
        self._words = words

    def findings(self) -> Iterator[tuple[Finding, bool]]:
        while True:
            path, line, value, is_secret = self._case()
            prefix, _, suffix = line.partition(_VALUE_MARKER)
            left_context = self._filler() + self._pick(" \n") + prefix
            text = left_context + value + suffix + self._pick(" \n") + self._filler()
            yield Finding.at(
                path, text, len(left_context), len(left_context) + len(value)
            ), is_secret

    def _case(self) -> tuple[str, str, str, bool]:
        """Sample a weighted case and return its path, line template, value and ``is_secret`` label."""
        pick = self._pick
        make_key = self._key
        make_token = self._issued_token
        path = pick((*OTHER_PATHS, self._phrase("/", 2)))
        word = pick(self._words)
        password_name = pick(("", "db_", f"{word}_")) + pick(PASSWORD_NAMES)
        secret_name = pick(
            (password_name, pick(KEY_NAMES), f"{word}_{pick(KEY_NAMES)}")
        )
        metadata_name = f"{secret_name}_{pick(METADATA_SUFFIXES)}"
        other_name = pick(OTHER_NAMES)
        url = f"{pick(('https', 'postgres', 'redis'))}://{pick((word, ''))}:{_VALUE_MARKER}@example.org"
        pem_boundary = (
            f"-----{{}} {pick(('', 'RSA ', 'OPENSSH '))}PRIVATE KEY-----".format
        )
        header = pick(HEADER_TEMPLATES).format(_VALUE_MARKER)
        login = pick(LOGIN_TEMPLATES).format(_VALUE_MARKER)

        def assign(
            *names: str, forms: Sequence[str] = QUOTED_TEMPLATES + UNQUOTED_TEMPLATES
        ) -> str:
            return pick(forms).format(pick(names), _VALUE_MARKER)

        weighted_cases = [
            (18, path, assign(secret_name), make_key, True),
            (
                8,
                path,
                assign(password_name, password_name, secret_name),
                self._password,
                True,
            ),
            (
                3,
                path,
                assign(password_name, forms=QUOTED_TEMPLATES),
                self._passphrase,
                True,
            ),
            (
                5,
                path,
                pick((_VALUE_MARKER, assign(secret_name, word))),
                make_token,
                True,
            ),
            (3, path, header, pick((make_key, make_key, make_token)), True),
            (4, path, pick((url, url, login)), pick((self._password, make_key)), True),
            (
                1,
                path,
                f"{pem_boundary('BEGIN')}\n{_VALUE_MARKER}\n{pem_boundary('END')}",
                self._key_body,
                True,
            ),
            (2, pick(SECRET_PATHS), assign(word), make_key, True),
            (2, pick(FIXTURE_PATHS), assign(secret_name), make_key, False),
            (
                2,
                path,
                f"{pick(PLACEHOLDER_WORDS)} {assign(secret_name)}",
                make_key,
                False,
            ),
            (8, path, assign(other_name), make_key, False),
            (6, path, pick((_VALUE_MARKER, assign(word))), make_key, False),
            (
                6,
                pick((path, *SECRET_PATHS)),
                assign(secret_name),
                self._placeholder,
                False,
            ),
            (2, path, pick((url, header, login)), self._placeholder, False),
            (6, path, assign(secret_name, forms=UNQUOTED_TEMPLATES), self._code, False),
            (
                4,
                path,
                assign(metadata_name, other_name, word),
                pick((self._identifier, self._password)),
                False,
            ),
            (
                4,
                path,
                assign(secret_name, metadata_name, word),
                lambda: pick(SETTING_VALUES),
                False,
            ),
            (
                3,
                path,
                assign(metadata_name, word, forms=QUOTED_TEMPLATES),
                self._passphrase,
                False,
            ),
            (
                3,
                path,
                assign(secret_name, metadata_name, word, forms=QUOTED_TEMPLATES),
                self._message,
                False,
            ),
            (
                4,
                path,
                assign(secret_name, "bearer", forms=("{} {}", "{} is {}")),
                self._word,
                False,
            ),
            (5, path, _VALUE_MARKER, pick((self._identifier, self._number)), False),
        ]
        _, path, line, make_value, is_secret = self._random.choices(
            weighted_cases, next(zip(*weighted_cases))
        )[0]
        return path, line, make_value(), is_secret

    def _key(self) -> str:
        return self._pick(
            (
                self._chars(self._pick((HEX, HEX.upper())), self._pick((32, 40, 64))),
                self._chars(HEX, 20, 64),
                self._chars(BASE62, 16, self._pick((40, 64, 200))),
                self._chars(
                    string.ascii_lowercase + self._pick(("", string.digits)), 20, 48
                ),
                self._chars(BASE62 + "+/", 40, 88) + self._pick(("", "=", "==")),
                str(uuid.UUID(int=self._random.getrandbits(128), version=4)),
            )
        )

    def _key_body(self) -> str:
        return "\n".join(
            self._chars(BASE62 + "+/", 64) for _ in range(self._random.randint(1, 6))
        )

    def _issued_token(self) -> str:
        prefix = self._pick((*TOKEN_PREFIXES, "eyJ"))
        if prefix == "eyJ":
            return prefix + ".".join(
                self._chars(BASE62 + "-_", 30, 90) for _ in range(3)
            )
        if prefix == "AKIA":
            return prefix + self._chars(string.ascii_uppercase + "234567", 16)
        return prefix + self._chars(BASE62, 20, 48)

    def _password(self) -> str:
        stem = self._pick(
            (self._phrase("", 1, 2), self._chars(string.ascii_lowercase, 3, 6))
        )
        suffix = self._chars(string.digits, 1, 4) + self._pick(
            (*"!#%*?", "", "", self._word())
        )
        memorable = self._pick((stem, stem.capitalize())) + suffix
        leetspeak = memorable.translate(str.maketrans("aeio", "@310"))
        return self._pick(
            (memorable, memorable, leetspeak, self._chars(BASE62 + "!#%*?-", 6, 20))
        )

    def _passphrase(self) -> str:
        return self._phrase(self._pick("  -"), 3, 6)

    def _word(self) -> str:
        return self._pick(self._pick((PROSE_WORDS, self._words)))

    def _filler(self) -> str:
        """Generate surrounding text: prose or another assignment, since a line can contain several."""
        prose = " ".join(self._word() for _ in range(self._random.randrange(7)))
        name = self._pick(self._pick((PASSWORD_NAMES, KEY_NAMES, OTHER_NAMES)))
        return self._pick(
            (*[prose] * 4, self._pick(QUOTED_TEMPLATES).format(name, self._key()))
        )

    def _message(self) -> str:
        words = [
            *self._random.sample(PROSE_WORDS, 2),
            self._word(),
            self._pick(PASSWORD_NAMES),
        ]
        return " ".join(
            self._random.sample(words, self._random.randint(2, 4))
        ).capitalize()

    def _number(self) -> str:
        return self._chars(string.digits, 16, 24)

    def _code(self) -> str:
        parts = self._random.sample(CODE_WORDS, self._random.randint(1, 2))
        parts.append(self._pick(self._pick((PASSWORD_NAMES, KEY_NAMES, self._words))))
        reference = self._pick("._").join(parts) + self._pick(("", "(", "()", "["))
        return self._pick((reference, reference, self._identifier()))

    def _placeholder(self) -> str:
        name = self._pick(PASSWORD_NAMES + KEY_NAMES)
        return self._pick(
            (
                self._pick((str.lower, str.upper))(f"your_{name}_here"),
                f"<{name.upper()}>",
                f"${{{self._phrase('_', 1, 3).upper()}}}",
                f"${name.upper()}",
                f"{{{{ {name} }}}}",
                f"INSERT-{name.upper()}-HERE",
                self._pick("xX*0") * self._random.randint(8, 40),
                (self._pick((HEX, "1234567890", BASE62)) * 4)[
                    : self._random.randint(8, 40)
                ],
                self._pick(("changeme", "password", "redacted")),
            )
        )

    def _identifier(self) -> str:
        pascal_case = self._phrase(" ", 2, 4).title().replace(" ", "")
        delimited = self._phrase(self._pick("_-/."), 2, 4) + self._pick(
            ("", "_v2", "-2024", "()")
        )
        return self._pick(
            (pascal_case, f"get{pascal_case}", f"read{pascal_case}()", delimited)
        )

    def _phrase(self, separator: str, *lengths: int) -> str:
        n_words = self._random.randint(lengths[0], lengths[-1])
        return separator.join(self._random.choices(self._words, k=n_words))

    def _chars(self, alphabet: str, *lengths: int) -> str:
        n_chars = self._random.randint(lengths[0], lengths[-1])
        return "".join(self._random.choices(alphabet, k=n_chars))
