"""Secret detection and masking, using only built-in Spark functions.

A high-recall regex extracts candidates: private keys, passwords in URLs, assigned values and long tokens. Most are
false positives, such as checksums, identifiers and placeholders. A random forest trained on labelled findings
classifies them by length, character transitions, dictionary coverage, file path and surrounding words. Each document's
candidates stay in an array within its row, so a scan is a single pass with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, inline, lit, xxhash64

from millrace.errors import InvalidInputError
from millrace.functions import ColumnOrName, as_column
from millrace.llm.forest import Forest
from millrace.llm.frames import nest_columns, unnest_columns

MASK = "[SECRET]"

_PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_KEY_BLOCK = rf"{_PRIVATE_KEY}(?:(?s:.{{0,16000}}?)-----END [A-Z ]{{0,40}}-----|[\r\nA-Za-z0-9+/=]*+)"
_URL_PREFIX = r"://[^\s:/@]{0,64}+:"
_ASSIGNMENT_PREFIX = r"[=:](?!//)[>=]?[ \t]{0,4}+[\x22\x27]?"
_TOKEN_CHAR = r"[A-Za-z0-9+/_-]"
_CANDIDATE_PATTERN = "|".join(
    [
        _KEY_BLOCK,
        rf"{_URL_PREFIX}[^\s/@]{{3,256}}+(?=@)",
        rf"{_ASSIGNMENT_PREFIX}(?!-----BEGIN|[a-z+:]{{2,24}}//)[!-~&&[^\x22\x27,;&]]{{6,}}+",
        rf"(?<!{_TOKEN_CHAR}){_TOKEN_CHAR}{{16}}(?<![A-Za-z][a-z]{{15}}(?![a-z]*+[A-Z0-9+/_-])){_TOKEN_CHAR}*+"
        rf"(?:\.{_TOKEN_CHAR}{{10,}}+){{0,4}}+(?:==?(?![^\s\x22\x27,;])(?![\x22\x27]\w))?",
    ]
)
_PREFIX_PATTERN = rf"^(?:{_URL_PREFIX}|{_ASSIGNMENT_PREFIX})"

# The published formats of widely used access keys.
_KNOWN_FORMATS = (
    r"(?:AKIA|ASIA)[A-Z0-9]{16}",
    r"gh[pousr]_[A-Za-z0-9]{30,}",
    r"github_pat_\w{22,}",
    r"glpat-[\w-]{20,}",
    r"xox[abprs]-[\w-]{10,}",
    r"[rs]k_live_\w{16,}",
    r"sk-[\w-]{32,}",
    r"AIza[\w-]{35}",
    r"(?:npm|hf)_[A-Za-z0-9]{30,}",
    r"eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,}",
    _PRIVATE_KEY,
)

# Common words in identifiers and placeholders. All have at least four letters, so random strings rarely contain one.
DICTIONARY = """
    abstract access account admin args auth base build cache change class client config connection content controller
    data default delete demo dummy enter environ error example factory fake false file handler here home host http
    index input insert item list load local main manager message model module name none null object option package
    param password path placeholder private project provider public read redacted replace request required resource
    response sample secret self server service session settings source string system test text this todo token true
    type undefined update user util value version with your
""".split()

_CREDENTIAL_WORDS = r"passw|passphrase|pwd|secret|token|(?:api|access|private|signing)[ _-]?key|credential|auth|bearer"
_BENIGN_WORDS = r"commit|sha\d*\b|md5|checksum|digest|hash|integrity|[gu]uid|(?:\b|_)id\b|etag|revision|version|public"
_EXAMPLE_WORDS = r"example|sample|dummy|fake|placeholder|e\.g\."
_CONTEXT_CHARS = 48


def _match_ratio_sql(pattern: str) -> str:
    """Return SQL for the fraction of the candidate's characters matched by `pattern`."""
    return f"1 - length(regexp_replace(c.value, r'{pattern}', '')) / length(c.value)"


# SQL expressions over the candidate struct `c`: its `value`, the text `before` and `after` it, and the file `path`.
FEATURES = {
    "length": "length(c.value)",
    "class_changes": _match_ratio_sql(
        r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)|[^A-Za-z\d](?=[A-Za-z\d])"
    ),
    "digit_changes": _match_ratio_sql(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
    "case_changes": _match_ratio_sql(r"[a-z](?=[A-Z])"),
    "vowel_changes": _match_ratio_sql(
        r"(?i)[aeiou](?=[b-df-hj-np-tv-z])|[b-df-hj-np-tv-z](?=[aeiou])"
    ),
    "monotony": _match_ratio_sql(
        r"(?i)(.)(?=\1{3})|(?=0123|1234|2345|3456|4567|5678|6789|abcd|bcde|cdef)."
    ),
    "digits": _match_ratio_sql(r"\d"),
    "separators": _match_ratio_sql(r"[./_:-]"),
    "dictionary_coverage": _match_ratio_sql(
        "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))
    ),
    "known_format": f"c.value RLIKE r'^(?:{'|'.join(_KNOWN_FORMATS)})'",
    "blanked": r"c.value RLIKE r'(?i)^.{0,60}(?:example|dummy|x{6}|0{8}|\*{6})'",
    "is_code": r"c.value RLIKE r'^[$<{%]|[(\[]'",
    "test_path": r"c.path RLIKE r'(?i)(?:^|[/_.-])(?:tests?|specs?|fixtures?|mocks?|examples?|samples?)(?:$|[/_.-])'",
    "generated_path": r"c.path RLIKE r'(?i)lock(?:\.json|\.yaml)?$|\.(?:sum|svg|map|min\.js)$'",
    "settings_path": r"c.path RLIKE r'(?i)\.(?:env|ini|cfg|conf|ya?ml|properties|tf|pem)$|config|settings|deploy'",
    "named_credential": rf"c.before RLIKE r'(?i)(?:{_CREDENTIAL_WORDS})\w{{0,12}}(?: is)?\W{{1,12}}\z|{_URL_PREFIX}\z'",
    "named_harmless": rf"c.before RLIKE r'(?i)(?:{_BENIGN_WORDS})\w{{0,12}}\W{{1,8}}\z'",
    "assigned": rf"c.before RLIKE r'{_ASSIGNMENT_PREFIX}\z'",
    "near_example": rf"concat(c.before, ' ', c.after) RLIKE r'(?i)(?<![\w.@])(?:{_EXAMPLE_WORDS})'",
}

_FEATURE_STRUCT = (
    f"struct({', '.join(f'double({sql}) AS {name}' for name, sql in FEATURES.items())})"
)


def fit_secret_forest(
    findings: DataFrame,
    max_findings: int = 100_000,
    num_trees: int = 20,
    max_depth: int = 9,
) -> Forest:
    """Train a random forest on labelled findings: `value`, the text `before` and `after` it, `path` and `is_secret`.

    Uses at most `max_findings` rows, sampled by hash. Findings without a value or a label are skipped.
    """
    fields_sql = ", ".join(
        f"coalesce({name}, '') AS {name}"
        for name in ("value", "before", "after", "path")
    )
    examples = (
        findings.filter("value != '' AND is_secret IS NOT NULL")
        .selectExpr(f"struct({fields_sql}) AS c", "double(is_secret) AS label")
        .orderBy(xxhash64("c"), "label")
        .limit(max_findings)
        .selectExpr("label", f"inline(array({_FEATURE_STRUCT}))")
        .persist()
    )
    try:
        if examples.isEmpty():
            raise InvalidInputError("there are no labelled findings to learn from")
        return Forest.fit(examples, list(FEATURES), "label", num_trees, max_depth)
    finally:
        examples.unpersist()


def scan_secrets(
    docs: DataFrame,
    forest: Forest,
    path: ColumnOrName | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return `docs` with `n_candidates`, the detected `secrets`, and `masked_text` with each replaced by `MASK`.

    Each secret is a struct of `start` (0-based character offset), `length` and `score` (at least `threshold`). The
    output columns replace any of the same name. Texts are scanned in full. Null text has no candidates and stays null;
    a null path is treated as empty. Rows are scored independently, so duplicate rows get identical results. Empty
    input produces an empty result.
    """
    return unnest_columns(
        _scan_documents(docs, forest, path, threshold),
        "n_candidates",
        "secrets",
        "masked_text",
    )


def mask_secrets(
    docs: DataFrame,
    forest: Forest,
    path: ColumnOrName | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return `docs` with `text` masked as in `scan_secrets` and all other columns unchanged."""
    return unnest_columns(
        _scan_documents(docs, forest, path, threshold).withColumnRenamed(
            "masked_text", "text"
        ),
        "text",
    )


def _scan_documents(
    docs: DataFrame, forest: Forest, path: ColumnOrName | None, threshold: float
) -> DataFrame:
    path_or_empty = (
        lit("") if path is None else coalesce(as_column(path).cast("string"), lit(""))
    )
    nested = nest_columns(
        docs, col("text").cast("string").alias("text"), path_or_empty.alias("path")
    )
    return nested.select("row", inline(_build_scan_expr(forest, threshold)))


def _build_scan_expr(forest: Forest, threshold: float) -> Column:
    """Split `text` into matches and the gaps between them, and return the scan results as an array of one struct."""
    candidate_sql = f"""struct(
        substring(matched, length(lead) + 1) AS value,
        right(concat(if(i = 0, '', matches[i - 1]), gaps[i], lead), {_CONTEXT_CHARS}) AS before,
        left(gaps[i + 1], {_CONTEXT_CHARS}) AS after,
        path)"""
    scored_sql = _bind_variables_sql(
        "struct(concat(gaps[i], lead) AS plain, c.value AS value, "
        + forest.sql("f")
        + " AS score)",
        lead=f"regexp_extract(matched, r'{_PREFIX_PATTERN}', 0)",
        c=candidate_sql,
        f=_FEATURE_STRUCT,
    )
    is_secret_sql = f"each.score >= {float(threshold)!r}D"
    spans_sql = """transform(judged, (each, i) ->
        struct(ends[i] - length(each.value) AS start, length(each.value) AS length, each.score AS score))"""
    masked_sql = f"transform(judged, each -> concat(each.plain, if({is_secret_sql}, '{MASK}', each.value)))"
    result_sql = f"""array(struct(
        bigint(size(judged)) AS n_candidates,
        filter({spans_sql}, each -> {is_secret_sql}) AS secrets,
        concat(array_join({masked_sql}, ''), element_at(gaps, -1)) AS masked_text))"""
    return expr(
        _bind_variables_sql(
            result_sql,
            matches=f"regexp_extract_all(coalesce(text, ''), r'{_CANDIDATE_PATTERN}', 0)",
            gaps=f"if(size(matches) = 0, array(text), split(text, r'{_CANDIDATE_PATTERN}'))",
            judged=f"transform(matches, (matched, i) -> {scored_sql})",
            ends=_running_sums_sql(
                "transform(judged, each -> length(each.plain) + length(each.value))"
            ),
        )
    )


def _bind_variables_sql(body: str, **bindings: str) -> str:
    """Wrap the SQL `body` in let-style bindings. Each is evaluated once, however often a lambda references it."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _running_sums_sql(values_sql: str, block_size: int = 64) -> str:
    """Return SQL for an array's running sums, computed in blocks to scale to a million candidates per text."""

    def build_sum_sql(array_sql: str) -> str:
        return f"aggregate({array_sql}, 0, (so_far, term) -> so_far + term)"

    within_block_sql = build_sum_sql(
        f"slice(terms, n - n % {block_size} + 1, n % {block_size} + 1)"
    )
    return _bind_variables_sql(
        f"transform(terms, (_, n) -> bases[int(n DIV {block_size})] + {within_block_sql})",
        terms=values_sql,
        blocks=f"transform(sequence(0, size(terms), {block_size}), n -> {build_sum_sql(f'slice(terms, n + 1, {block_size})')})",
        bases=f"transform(blocks, (_, n) -> {build_sum_sql('slice(blocks, 1, n)')})",
    )
