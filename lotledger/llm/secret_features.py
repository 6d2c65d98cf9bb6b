"""Candidate patterns and feature extraction for the random forest secret classifier."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    left,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    right,
)

_CREDENTIAL = "password|passwd|pwd|passphrase|secret|token|key|auth|credentials"
_KEY_BLOCK = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+"
    r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
)
# Each expensive lookbehind is guarded by a cheap check of the preceding character.
_ASSIGNED_VALUE = (
    r"""(?<=[=:"'] |[=:"'])(?=[^\s"'=:]{2})"""
    rf"""(?<=(?i:{_CREDENTIAL})["']? ?[=:] ?["']?)[^\s"',;&]{{6,}}+"""
)
_URL_PASSWORD = r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s:/@]{4,128}+(?=@)"
# At least 20 characters, with a digit or a lower-to-uppercase transition to exclude plain words.
_LONG_TOKEN = (
    r"(?<![\w+/-])(?=[\w+/-]{20})(?=[\w+/-]*?(?:[0-9]|[a-z][A-Z]))[\w+/-]++={0,2}"
)
CANDIDATE_PATTERN = "|".join([_KEY_BLOCK, _ASSIGNED_VALUE, _URL_PASSWORD, _LONG_TOKEN])

# Words that are common in identifiers and placeholders but not in random credentials.
DICTIONARY = (
    "abstract access account adapter admin api application auth backend base bucket build cache "
    "change client code config connection context controller data database default demo dummy "
    "enter env environ error event example factory fake field file function get handler here "
    "http image index input insert item key lib list local main manager message model module name "
    "node none null number object output package page password path placeholder private product "
    "project provider public redacted release replace report request required resource response "
    "sample secret server service session settings source src static string system table temp "
    "test the todo token true type undefined unknown update user util value version view your"
).split()

# Published prefixes of cloud, code-hosting, chat and payment credentials, web tokens and keys.
_ISSUER_PREFIX = r"^(AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abps]-|[rs]k[-_]|eyJ|-----BEGIN)"
_NON_SECRET_KEYWORD = (
    r"commit|revision|sha\d*|md5|checksum|digest|hash|etag|uuid|id|version|public|cache"
)
_SAMPLE_WORD = "example|sample|dummy|fake|placeholder"
_SAMPLE_PATH = (
    r"(^|[/_.-])(tests?|docs?|examples?|samples?|fixtures?|readme|lock|sum)($|[/_.-])"
)
_CONFIG_PATH = (
    r"(^|[/_.-])(env|conf|config|settings|secrets?|credentials|ya?ml|ini|pem)($|[/_.-])"
)
_CONTEXT_CHARS = 48


def features(value: Column, before: Column, after: Column, path: Column) -> Column:
    """Build a numeric feature array from a candidate's value, surrounding text and file path."""
    length = F.length(value)
    transition_pattern = (
        r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^a-zA-Z0-9](?=[a-zA-Z0-9])"
    )
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    left_context = lower(right(before, lit(_CONTEXT_CHARS)))
    right_context = lower(left(after, lit(_CONTEXT_CHARS)))
    path = lower(coalesce(path, lit("")))
    feature_cols = [
        length,
        regexp_count(value, lit(transition_pattern)) / length,
        regexp_count(value, lit(r"(.)(?=\1)")) / length,
        1 - F.length(regexp_replace(lower(value), dictionary_pattern, "")) / length,
        value.rlike(_ISSUER_PREFIX),
        path.rlike(_SAMPLE_PATH),
        path.rlike(_CONFIG_PATH),
        left_context.rlike(rf"({_CREDENTIAL}|bearer)( is)?\W*\z|://\S+:\z"),
        left_context.rlike(rf"(?<![a-z])({_NON_SECRET_KEYWORD})([\W_]key)?\W*\z"),
        concat(left_context, right_context).rlike(
            rf"(?<![a-z.])({_SAMPLE_WORD})(?![a-z]|\.[a-z])"
        ),
    ]
    return array(*(feature.cast("double") for feature in feature_cols))
