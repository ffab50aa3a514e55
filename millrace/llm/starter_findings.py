"""Synthetic training data for the secret classifier, for teams that have no labelled findings yet.

Each category pairs value templates with the contexts they appear in. Every value is derived from a hash, so none is a
real credential. Add your own labelled findings and retrain: the model can only distinguish patterns that are
represented in its training data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.secret_scan import DICTIONARY

# Value templates are SQL expressions over pseudorandom columns: `hex`, `b64`, `alnum`, `digits` and `letters` are long
# strings, `n` is an integer from 0 to 999, and `one`, `two` and `three` are dictionary words.
_PROVIDER_KEYS = (
    "'AKIA' || upper(left(alnum, 16))",
    "'ASIA' || upper(left(translate(alnum, '0189', ''), 16))",
    "'ghp_' || left(alnum, 36)",
    "'glpat-' || left(alnum, 20)",
    "'xoxb-' || left(digits, 12) || '-' || right(digits, 12) || '-' || left(alnum, 24)",
    "'sk_live_' || left(alnum, 24)",
    "'sk-' || left(alnum, 48)",
    "'AIza' || left(translate(b64, '+/', '-_'), 35)",
    "'eyJ' || left(alnum, 30) || '.eyJ' || right(alnum, 50) || '.' || reverse(left(alnum, 43))",
    r"'-----BEGIN RSA PRIVATE KEY-----\n' || repeat(b64 || '\n', 1 + n % 20) || '-----END RSA PRIVATE KEY-----'",
)
_RANDOM_STRINGS = (
    "left(hex, 16 + n % 12)",
    "left(hex, 32 + 8 * (n % 5))",
    "left(digits, 8 + n % 9) || right(hex, 8 - n % 9)",
    "upper(left(hex, 16 + n % 20))",
    "left(alnum, 16 + n % 40)",
    "left(b64, 40)",
    "left(b64, 22 + 4 * (n % 12)) || '=='",
    "concat_ws('-', left(hex, 8), substr(hex, 9, 4), substr(hex, 13, 4), substr(hex, 17, 4), right(hex, 12))",
)
_SHORT_RANDOM_STRINGS = (
    "left(hex, 8 + n % 8)",
    "left(alnum, 4) || n % 10 || right(alnum, 3 + n % 8)",
    "left(alnum, 5) || substr('!#*^', 1 + n % 4, 1) || n % 10 || right(alnum, 2 + n % 9)",
)
_HUMAN_PASSWORDS = (
    "initcap(one) || n || '!'",
    "translate(one || two, 'aeio', '4310') || n",
    "reverse(one) || n",
)
_PLACEHOLDERS = (
    "'your_' || one || '_here'",
    "upper('your_' || one || '_' || two)",
    "'<' || one || '-' || two || '>'",
    "'$' || '{' || upper(one || '_' || two) || '}'",
    "'$' || upper(one || '_' || two)",
    "'{{' || one || '.' || two || '}}'",
    "repeat(substr('xX*0', 1 + n % 4, 1), 6 + n % 35)",
    "left(repeat('1234567890abcdef', 3), 6 + n % 35)",
    "elt(1 + n % 5, 'changeme', 'password', 'undefined', 'required', 'REDACTED')",
    "one || '.' || two || elt(1 + n % 3, '(', '[', '')",
    "one || '_' || two",
)
_REDACTED_KEYS = (
    "'AKIA' || repeat('X', 16)",
    "'AKIA' || upper(left(alnum, 9)) || 'EXAMPLE'",
    "elt(1 + n % 3, 'ghp_', 'sk_live_', 'sk-') || repeat(substr('xX0', 1 + n % 3, 1), 36)",
)
_IDENTIFIERS = (
    "initcap(one) || initcap(two) || initcap(three) || if(n % 4 = 0, string(n), '')",
    "concat_ws('_', one, two, three)",
    "upper(concat_ws('_', one, two, three))",
    "concat_ws('-', one, two, three, n)",
    "concat_ws('/', '', one, two, 'v' || n % 10, three)",
    "left(letters, 6 + n % 7)",
)
_WORDS_AND_NUMBERS = (
    "left(letters, 6 + n % 30)",
    "upper(left(letters, 6 + n % 30))",
    "concat_ws('.', n % 12, n % 7, n)",
    "left(digits, 6 + n % 14)",
    "concat_ws('-', left(digits, 4), substr(digits, 5, 4), substr(digits, 9, 4), right(digits, 4))",
)

# In context templates, | marks the position of the value and ~ is replaced with a random word.
_CREDENTIAL_CONTEXTS = (
    "~ ~ password=| ~ ~",
    '~ ~ token = "|" ~ ~',
    "~_PASSWORD=|\n~",
    '  "api_key": "|",\n',
    "export SECRET_KEY=|\n",
    "aws_secret_access_key = |\n",
    "  client_secret: |\n  ~: ~",
    "Authorization: Bearer |\n",
    "/~?access_token=|&~=~",
    "postgres://~:|@~:5432/~",
    "~ ~ pwd: | ~",
    "~ the API key is | ~",
)
_BENIGN_CONTEXTS = (
    "~ ~ commit | ~ ~",
    "~ sha256:| ~",
    '  "integrity": "|",\n',
    "checksum = |\n",
    "~ request_id=| ~",
    '  "id": "|",\n',
    "ETag: |\n",
    "public_key = |\n",
    "password_hash: |\n",
    "~ ~=| ~",
    "~ ~: | ~ ~",
)
_PROSE_CONTEXTS = ("~ ~ ~ | ~ ~ ~", "~ ~. |\n~ ~", "|", '~ ("|") ~')
_EXAMPLE_CONTEXTS = (
    "For example, password=| ~",
    '# a dummy value\ntoken = "|"\n',
    "secret: | (placeholder)",
)

_PATHS = (
    "",
    "web",
    "src/app.py",
    "README.md",
    ".env",
    "config/production.yaml",
    "deploy/main.tf",
    "logs/server.log",
)
_TEST_PATHS = (
    "tests/test_login.py",
    "spec/fixtures/users.yml",
    "examples/quickstart.js",
)
_GENERATED_PATHS = ("package-lock.json", "yarn.lock", "go.sum", "static/app.min.js")


class _FindingCategory(NamedTuple):
    is_secret: bool
    shapes: tuple[str, ...]
    places: tuple[str, ...]
    paths: tuple[str, ...] = _PATHS + _TEST_PATHS


_FINDING_CATEGORIES = (
    _FindingCategory(True, _PROVIDER_KEYS, _PROSE_CONTEXTS),
    _FindingCategory(
        True,
        _PROVIDER_KEYS,
        _CREDENTIAL_CONTEXTS + _BENIGN_CONTEXTS + _EXAMPLE_CONTEXTS,
        _PATHS + _GENERATED_PATHS,
    ),
    _FindingCategory(True, _RANDOM_STRINGS, _CREDENTIAL_CONTEXTS),
    _FindingCategory(
        True,
        _RANDOM_STRINGS + _SHORT_RANDOM_STRINGS,
        _CREDENTIAL_CONTEXTS + _EXAMPLE_CONTEXTS,
        _PATHS,
    ),
    _FindingCategory(
        True, _SHORT_RANDOM_STRINGS + _HUMAN_PASSWORDS, _CREDENTIAL_CONTEXTS, _PATHS
    ),
    _FindingCategory(
        False, _HUMAN_PASSWORDS, _CREDENTIAL_CONTEXTS + _EXAMPLE_CONTEXTS, _TEST_PATHS
    ),
    _FindingCategory(
        False, _PLACEHOLDERS + _REDACTED_KEYS, _CREDENTIAL_CONTEXTS + _EXAMPLE_CONTEXTS
    ),
    _FindingCategory(
        False, _IDENTIFIERS + _REDACTED_KEYS, _CREDENTIAL_CONTEXTS + _PROSE_CONTEXTS
    ),
    _FindingCategory(
        False,
        _IDENTIFIERS + _WORDS_AND_NUMBERS + _HUMAN_PASSWORDS + _REDACTED_KEYS,
        _BENIGN_CONTEXTS + _PROSE_CONTEXTS,
    ),
    _FindingCategory(
        False,
        _RANDOM_STRINGS + _SHORT_RANDOM_STRINGS,
        _BENIGN_CONTEXTS + _PROSE_CONTEXTS,
        _PATHS + _GENERATED_PATHS,
    ),
)


def generate_synthetic_findings(
    spark: SparkSession, rows_per_category: int = 800
) -> DataFrame:
    """Generate deterministic findings for `fit_secret_forest`: `value`, `before`, `after`, `path` and `is_secret`."""
    templates = list(
        dict.fromkeys(
            template for category in _FINDING_CATEGORIES for template in category.shapes
        )
    )
    template_index_sql = _choice_by_category_sql(
        (
            [templates.index(template) for template in category.shapes]
            for category in _FINDING_CATEGORIES
        ),
        "shape",
    )
    random_inputs = spark.range(
        rows_per_category * len(_FINDING_CATEGORIES), numPartitions=1
    ).selectExpr(
        "id",
        f"int(id % {len(_FINDING_CATEGORIES)}) AS kind",
        "int(pmod(xxhash64(id), 1000)) AS n",
        # Random strings sometimes contain a short run or word; inject some so they are not learned as benign signals.
        "overlay(sha2(string(id), 512), elt(1 + least(n % 11, 2), '77777', 'abcd', ''), 9) AS hex",
        "overlay(left(base64(unhex(hex)), 76), if(n % 7 = 0, 'data', ''), 9) AS b64",
        "translate(hex, '0123456789abcdef', 'eeaiounrsthlcdmg') AS letters",
        "translate(b64, '+/', '') AS alnum",
        "translate(hex, 'abcdef', '') AS digits",
        *(
            f"{_choice_sql(DICTIONARY, name)} AS {name}"
            for name in ("one", "two", "three")
        ),
    )
    findings = random_inputs.selectExpr(
        # Use explode so that downstream filters on the value do not each inline all the templates.
        f"explode(array(elt(1 + {template_index_sql}, {', '.join(templates)}))) AS value",
        f"replace({_choice_by_category_sql((category.places for category in _FINDING_CATEGORIES), 'place')}, '~', reverse(three)) AS place",
        f"{_choice_by_category_sql((category.paths for category in _FINDING_CATEGORIES), 'path')} AS path",
        f"array({', '.join(str(category.is_secret) for category in _FINDING_CATEGORIES)})[kind] AS is_secret",
    )
    return findings.selectExpr(
        "value",
        "split_part(place, '|', 1) AS before",
        "split_part(place, '|', 2) AS after",
        "path",
        "is_secret",
    )


def _choice_sql(options: Sequence[str | int], salt: str) -> str:
    return f"array({', '.join(map(repr, options))})[int(pmod(xxhash64(id, '{salt}'), {len(options)}))]"


def _choice_by_category_sql(
    options_by_category: Iterable[Sequence[str | int]], salt: str
) -> str:
    return f"array({', '.join(_choice_sql(options, salt) for options in options_by_category)})[kind]"
