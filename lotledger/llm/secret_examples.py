"""Synthetic labelled findings to bootstrap the secret classifier until real ones are reviewed.

All values are generated from hashes of the row number; none is a real credential.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    base64,
    col,
    elt,
    initcap,
    left,
    lit,
    pmod,
    regexp_replace,
    repeat,
    sha2,
    split,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from lotledger.llm.secret_features import DICTIONARY

_ASSIGNMENTS = (
    'api_key = "',
    "API_KEY=",
    '"client_secret": "',
    "access_token: ",
    "db.password=",
)
_MENTIONS = ("Authorization: Bearer ", "the token is ")
_URL_LEAD = "postgres://app:"
_URL_TAIL = "@db.example.com/main"
_NON_SECRET_PREFIXES = (
    "commit ",
    "sha256: ",
    'checksum = "',
    "request_id=",
    'ETag: "',
    "public key: ",
    "cache_key = ",
)
_PROSE_PREFIXES = ("", "as described in ", "then call ", "it returned ", "see ")
_SUFFIXES = ("", '"\n', " and then", "\nport = 8080", " # as in the example")
_PATHS = ("", "", "", "src/main.py", "notes.txt")
_CONFIG_PATHS = (".env", "deploy/config.yaml")
_SAMPLE_PATHS = ("docs/readme.md", "tests/fixtures.py", "yarn.lock")


def generate_seed_findings(spark: SparkSession, num_rows: int = 6_000) -> DataFrame:
    """Generate ``num_rows`` rows of ``value``, ``before``, ``after``, ``path``, ``is_secret``."""

    def hash_mod(salt: str, modulus: int) -> Column:
        return pmod(xxhash64("id", lit(salt)), modulus).cast("int")

    def choose(salt: str, *choices: Column | str) -> Column:
        return elt(hash_mod(salt, len(choices)) + 1, *map(lit, choices))

    def concat(*parts: Column | str) -> Column:
        return F.concat(*map(lit, parts))

    digits = col("digits")
    letters = col("letters")
    words = col("words")
    hex_token = left(digits, 24 + 8 * hash_mod("bytes", 6))
    opaque_token = choose(
        "opaque",
        hex_token,
        hex_token,
        upper(hex_token),
        left(letters, 20 + hash_mod("size", 50)),
        left(base64(unhex(digits)), 24 + 4 * hash_mod("size", 12)),
        regexp_replace(digits, "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"),
    )
    prefix = choose("prefix", "ghp_", "glpat-", "sk_live_", "xoxb-", "AIza", "eyJ")
    issuer_credential = choose(
        "issued",
        concat(prefix, left(letters, 24 + hash_mod("size", 24))),
        concat("AKIA", upper(left(letters, lit(16)))),
        concat(
            "-----BEGIN PRIVATE KEY-----\n", repeat(letters, 1 + hash_mod("size", 20))
        ),
    )
    password = concat(
        left(letters, 7 + hash_mod("size", 10)), choose("sign", "", "!", "#1", "%")
    )
    identifier = choose(
        "identifier",
        array_join(words, "_"),
        array_join(transform(words, lambda word: initcap(word)), ""),
        concat(array_join(words, "/"), "/v", hash_mod("size", 30)),
        concat(array_join(words, "-"), "-", 1990 + hash_mod("size", 40)),
    )
    placeholder = choose(
        "placeholder",
        identifier,
        array_join(F.slice(words, 1, 2), ""),
        concat("${", upper(array_join(F.slice(words, 1, 2), "_")), "}"),
        concat("<your-", words[0], "-here>"),
        concat(
            choose("masked", "", prefix),
            repeat(choose("mask", *"xX*0"), 8 + hash_mod("size", 33)),
        ),
    )
    assignment = choose("lead", *_ASSIGNMENTS)
    prose = choose("lead", *_PROSE_PREFIXES)
    templates = [
        (opaque_token, assignment, True),
        (opaque_token, choose("setting", assignment, _URL_LEAD, *_MENTIONS), True),
        (password, choose("setting", assignment, _URL_LEAD), True),
        (issuer_credential, choose("setting", assignment, prose), True),
        (
            placeholder,
            choose("setting", assignment, assignment, _URL_LEAD, *_MENTIONS),
            False,
        ),
        (opaque_token, choose("lead", *_NON_SECRET_PREFIXES), False),
        (opaque_token, prose, False),
        (identifier, prose, False),
    ]
    template_idx = hash_mod("kind", len(templates))
    value, before, is_secret = (
        array(*map(lit, column))[template_idx] for column in zip(*templates)
    )
    dictionary = split(lit(" ".join(DICTIONARY)), " ")
    path_for_label = when(is_secret, choose("file", *_CONFIG_PATHS)).otherwise(
        choose("file", *_SAMPLE_PATHS)
    )
    return (
        spark.range(num_rows, numPartitions=1)
        .withColumn("digits", sha2(col("id").cast("string"), 512))
        .withColumn("letters", regexp_replace(base64(unhex(digits)), r"[\W_]", ""))
        .withColumn(
            "words",
            array(*(dictionary[hash_mod(salt, len(DICTIONARY))] for salt in "abcd")),
        )
        .select(
            value.alias("value"),
            before.alias("before"),
            when(before == _URL_LEAD, _URL_TAIL)
            .otherwise(choose("tail", *_SUFFIXES))
            .alias("after"),
            choose(
                "path", *_PATHS, *_CONFIG_PATHS, *_SAMPLE_PATHS, path_for_label
            ).alias("path"),
            is_secret.alias("is_secret"),
        )
    )
