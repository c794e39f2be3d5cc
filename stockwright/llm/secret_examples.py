"""Synthetic labelled findings for training a scanner before a team has reviewed findings of its own.

Every value is generated from a hash of its row number. None is a real credential.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    from_json,
    initcap,
    left,
    lit,
    lower,
    md5,
    pmod,
    printf,
    regexp_replace,
    repeat,
    sha2,
    size,
    translate,
    unhex,
    upper,
    when,
)

from stockwright.llm.secret_words import DICTIONARY, ISSUER_PREFIXES
from stockwright.sources.workspace import materialize

# Text that precedes a credential, a public value, or either one in prose.
SECRET_PREFIXES = (
    'token = "',
    "TOKEN=",
    "api_key: ",
    'apiKey: "',
    "API_KEY = '",
    '"client_secret": "',
    "secret_access_key = ",
    "Authorization: Bearer ",
    "auth_token=",
    'password = "',
    "DB_PASSWORD=",
    "pwd: ",
    "my token is ",
    "the key is ",
    "SECRET_KEY = '",
    "signing_key: ",
)
PASSWORD_PREFIXES = (
    'password = "',
    "DB_PASSWORD=",
    "pwd: ",
    "'passwd' => '",
    "MAIL_PASS=",
    '"password": "',
)
URL_PREFIXES = ("postgres://admin:", "https://deploy:", "redis://:", "ftp://anna:")
HARMLESS_PREFIXES = (
    "commit ",
    "sha256: ",
    'checksum = "',
    '"integrity": "',
    "md5=",
    "ETag: ",
    'request_id = "',
    "uuid: ",
    "trace id ",
    "revision ",
    'token_id = "',
    "key fingerprint: ",
    "password hash: ",
    '"digest": "',
    "orderId=",
    "cache_key: ",
    'public_key = "',
)
PLAIN_PREFIXES = ("", " ", " (", " | ", ": ", ' = "', ", ")
SUFFIXES = ('"', '",', "'", "", ".", ");")
SETTINGS_PATHS = (
    ".env",
    "config/production.yml",
    "deploy/settings.py",
    "conf/credentials.json",
)
SAMPLE_PATHS = (
    "docs/tutorial.md",
    "tests/fixtures/login.json",
    "examples/client.py",
    "README.md",
)
GENERATED_PATHS = ("package-lock.json", "go.sum", "vendor/manifest.txt", "CHANGELOG.md")
PLAIN_PATHS = (
    "",
    "src/main.py",
    "forum/thread/81",
    "https://blog.example.org/post",
    "web",
    "notes.txt",
)
ALL_PREFIXES = SECRET_PREFIXES + HARMLESS_PREFIXES + PLAIN_PREFIXES * 3
ALL_PATHS = SETTINGS_PATHS + SAMPLE_PATHS + GENERATED_PATHS + PLAIN_PATHS * 3

# Each recipe assigns a label to a combination of value kind, prefixes and paths.
RECIPE_FIELDS = {
    "is_secret": "boolean",
    "kind": "string",
    "leads": "array<string>",
    "paths": "array<string>",
}
RECIPES = (
    (True, "random", SECRET_PREFIXES, SETTINGS_PATHS + PLAIN_PATHS),
    (True, "random", SECRET_PREFIXES, SAMPLE_PATHS + PLAIN_PATHS),
    (True, "random", URL_PREFIXES, ALL_PATHS),
    (True, "issued", ALL_PREFIXES, ALL_PATHS),
    (True, "issued", PLAIN_PREFIXES, PLAIN_PATHS),
    (True, "password", PASSWORD_PREFIXES + URL_PREFIXES, ALL_PATHS),
    (True, "password", PASSWORD_PREFIXES, SETTINGS_PATHS + PLAIN_PATHS),
    (True, "memorable", PASSWORD_PREFIXES + URL_PREFIXES, SETTINGS_PATHS + PLAIN_PATHS),
    (True, "phrase", ('password = "', "passphrase: '"), SETTINGS_PATHS + PLAIN_PATHS),
    (True, "symbols", SECRET_PREFIXES + URL_PREFIXES, ALL_PATHS),
    (True, "private key", ALL_PREFIXES, ALL_PATHS),
    (
        True,
        "number",
        ('password = "', "DB_PASSWORD=", "pwd: ", "secret="),
        SETTINGS_PATHS + PLAIN_PATHS,
    ),
    (True, "blob", SECRET_PREFIXES + URL_PREFIXES, SETTINGS_PATHS + PLAIN_PATHS),
    (
        False,
        "blob",
        ("data:image/png;base64,", *HARMLESS_PREFIXES, *PLAIN_PREFIXES * 3),
        ALL_PATHS,
    ),
    (False, "random", HARMLESS_PREFIXES, ALL_PATHS),
    (False, "random", PLAIN_PREFIXES, GENERATED_PATHS + PLAIN_PATHS),
    (
        False,
        "random",
        ('dummy_token = "', "fakeApiKey: ", "example secret: "),
        SAMPLE_PATHS,
    ),
    (False, "random", ('"key": "', "key: "), GENERATED_PATHS),
    (False, "wordy", ALL_PREFIXES, ALL_PATHS),
    (False, "wordy", SECRET_PREFIXES + PASSWORD_PREFIXES + URL_PREFIXES, ALL_PATHS),
    (False, "reference", SECRET_PREFIXES + PASSWORD_PREFIXES + URL_PREFIXES, ALL_PATHS),
    (
        False,
        "word",
        (
            "the secret: ",
            "token: ",
            "Password: ",
            'sort_key = "',
            "primary_key=",
            "token = '",
        ),
        ALL_PATHS,
    ),
    (False, "phrase", ('her secret: "', "token: '", 'partitionKey = "'), ALL_PATHS),
    (False, "key mention", ALL_PREFIXES, ALL_PATHS),
    (False, "filler", SECRET_PREFIXES + PASSWORD_PREFIXES + PLAIN_PREFIXES, ALL_PATHS),
    (False, "number", HARMLESS_PREFIXES + PLAIN_PREFIXES * 3, ALL_PATHS),
)
# Format strings for identifiers, file names and placeholders. The arguments are three words and a year.
WORDY_FORMATS = tuple(
    "%s%s%s %s%s%sV2 %s_%s_%s_%d %s/%s/v1/%s YOUR_%S_KEY_HERE ${%S_TOKEN} %s.get%s() <%s-%s> %s%s %s".split()
)
REFERENCE_FORMATS = (
    "${%S_%S}",
    "$%S",
    "{{ %s_%s }}",
    "<%s>",
    "%s.%s(",
    "self.%s",
    "%s[",
    "%%(%s)s",
    "your %s here",
)
# Common words used in both sentences and passwords, followed by common code literals.
PLAIN_WORDS = tuple("""
    a about always amber autumn because bridge candle dragon early falcon garden hidden I is it keep little marble never
    nobody of orange patience purple quiet river shadow silver spring that thunder tiger told under violet was winter
    """.split())
CONSTANTS = ("True", "false", "None", "null", "str", "0", "1", "256")


def generate_synthetic_findings(
    spark: SparkSession, num_rows: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate synthetic credentials and common false positives in the schema ``SecretScanner.fit`` expects."""
    recipe_type = f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in RECIPE_FIELDS.items())}>"
    recipe = _random_literal(
        "recipe", [dict(zip(RECIPE_FIELDS, recipe)) for recipe in RECIPES], recipe_type
    )
    value = coalesce(
        *[
            when(col("recipe.kind") == kind, expr)
            for kind, expr in _value_generators().items()
        ]
    )
    before = concat_ws(
        " ",
        _random_literal("word before", DICTIONARY),
        _random_element("lead", col("recipe.leads")),
    )
    after = concat_ws(
        " ",
        _random_literal("trail", SUFFIXES),
        _random_literal("word after", DICTIONARY),
    )
    recipes_df = spark.range(seed * num_rows, (seed + 1) * num_rows).withColumn(
        "recipe", recipe
    )
    findings = recipes_df.select(
        value,
        before,
        after,
        _random_element("path", col("recipe.paths")),
        "recipe.is_secret",
    )
    return materialize(findings.toDF("value", "before", "after", "path", "is_secret"))


def _value_generators() -> dict[str, Column]:
    """Map each value kind to an expression that generates a value from the row number."""
    hexadecimal = left(
        sha2(_seed("hex"), 512),
        _random_literal("hex length", (16, 20, 24, 32, 40, 64), "int"),
    )
    alnum = _random_text("mixed", "[A-Za-z0-9]", 20 + _random_int("mixed length", 25))
    uuid = regexp_replace(
        md5(_seed("uuid")), "(.{8})(.{4})(.{4})(.{4})(.*)", "$1-$2-$3-$4-$5"
    )
    issuer_tokens = array(
        concat(_random_literal("prefix", ISSUER_PREFIXES), alnum),
        concat(lit("AKIA"), upper(_random_text("key id", "[A-Za-z2-7]", 16))),
        format_string(
            "eyJ%s.eyJ%s.%s", *[_random_text(part, r"\w", 36) for part in "abc"]
        ),
        concat(
            _random_literal("scheme", ("Bearer ", "use ")),
            _random_literal("prefix", ISSUER_PREFIXES),
            alnum,
        ),
    )
    key_label = _random_literal(
        "label", ("PRIVATE KEY", "EC PRIVATE KEY", "PGP PRIVATE KEY BLOCK")
    )
    key_line = concat(
        _random_literal("break", ("\n", "\r\n", "\\n", " ")),
        _random_text("line", "[^=]", 64),
    )
    key_lines = repeat(key_line, 1 + _random_int("lines", 6))
    plain_words = [_random_literal(f"plain {i}", PLAIN_WORDS) for i in range(6)]
    phrase = array_join(
        F.slice(array(*plain_words), 1, 3 + _random_int("phrase length", 4)), " "
    )
    base_word = when(_random_int("case", 2) == 0, plain_words[0]).otherwise(
        initcap(plain_words[0])
    )
    weak_password = concat(
        base_word,
        _random_element("more", array(lit(""), plain_words[1])),
        _random_int("tail", 2100).cast("string"),
    )
    random_tokens = array(
        hexadecimal,
        hexadecimal,
        upper(hexadecimal),
        alnum,
        _random_text("base64", "[^=]", 40),
        uuid,
    )
    words = _random_literal("first", DICTIONARY), *[
        initcap(_random_literal(salt, DICTIONARY)) for salt in ("second", "third")
    ]
    filler = repeat(
        _random_literal("filler", ("x", "X", "0", "*", "1234567890", "abcdef123456")),
        200,
    )
    placeholder = left(
        filler, _random_literal("filler length", (8, 12, 16, 20, 32, 40, 200), "int")
    )
    return {
        "random": _random_element("random", random_tokens),
        "blob": repeat(
            _random_text("blob", "[^=]", 80), 1 + _random_int("blob length", 5)
        ),
        "issued": _random_element("issuer", issuer_tokens),
        "private key": format_string(
            "-----BEGIN %s-----%s\n-----END %1$s-----", key_label, key_lines
        ),
        "key mention": format_string(
            "-----BEGIN %s----- %s, %2$s -----END %1$s-----", key_label, phrase
        ),
        "password": translate(
            _random_text("password", "[^=]", 4 + _random_int("length", 16)),
            "+/aAbBc",
            "!#$%,; ",
        ),
        "memorable": concat(
            weak_password, _random_literal("mark", ("", "!", "#", "?"))
        ),
        "symbols": translate(
            _random_text("signs", "[^=]", 20 + _random_int("length", 50)),
            "ABCDEFGHIJ",
            "!@#$%^&*()",
        ),
        "phrase": phrase,
        "word": _random_literal("word", PLAIN_WORDS + CONSTANTS * 2),
        "reference": printf(
            _random_literal("reference", REFERENCE_FORMATS), *map(lower, words)
        ),
        "wordy": printf(
            _random_literal("format", WORDY_FORMATS),
            *words,
            2000 + _random_int("year", 30),
        ),
        "filler": concat(
            _random_literal("mask", ("", "", "sk-", "ghp_", "AKIA")), placeholder
        ),
        "number": left(
            regexp_replace(sha2(_seed("number"), 512), r"\D", ""),
            16 + _random_int("digits", 5),
        ),
    }


def _seed(salt: str) -> Column:
    return concat_ws(" ", "id", lit(salt))


def _random_int(salt: str, upper_bound: Column | int) -> Column:
    return pmod(F.hash(_seed(salt)), upper_bound)


def _random_element(salt: str, options: Column) -> Column:
    return options[_random_int(salt, size(options))]


def _random_literal(
    salt: str, options: Sequence, element_type: str = "string"
) -> Column:
    return _random_element(
        salt, from_json(lit(json.dumps(options)), f"array<{element_type}>")
    )


def _random_text(salt: str, char_class: str, length: Column | int) -> Column:
    random_chars = regexp_replace(
        base64(unhex(sha2(_seed(salt), 512))), rf"\s|(?!{char_class}).", ""
    )
    return left(random_chars, lit(length))
