"""Word lists used to build secret scanning features."""

# Keywords that typically precede a credential.
SECRET_CUES = tuple(
    "apikey auth authorization bearer credential key pass passphrase passwd password pwd secret token".split()
)

# The subset of SECRET_CUES that precedes user-chosen values, which may be short or made of words.
PASSWORD_CUES = tuple("pass passphrase passwd password pwd".split())

# Keywords that typically precede a random-looking but public value.
HARMLESS_CUES = tuple("""
    cache checksum commit digest etag fingerprint foreign guid hash id integrity md order partition primary public
    revision sha sort trace uuid
    """.split())

# Keywords that indicate a placeholder value.
SAMPLE_CUES = tuple("dummy example fake mock placeholder sample".split())

# Path keywords that indicate sample data, real configuration and generated files, respectively.
SAMPLE_PATHS = tuple(
    "doc example fixture mock readme sample spec test tutorial".split()
)
SETTINGS_PATHS = tuple(
    "conf config credential deploy env prod production secret setting".split()
)
GENERATED_PATHS = tuple("build changelog dist lock manifest sum vendor".split())

# Credential prefixes of widely used services and formats.
ISSUER_PREFIXES = tuple(
    "-----BEGIN AIza AKIA ASIA eyJ gho_ ghp_ ghs_ github_pat_ glpat- hf_ npm_ pypi- sk- sk_live_ xoxb- xoxp-".split()
)

# Common words in identifiers, file names and placeholders.
DICTIONARY = tuple("""
    access account action add admin api app array asset auth back base buffer build button cache call change char check
    class client close code color column com config connect content context control count create custom data date debug
    default delete demo dev document down dummy edit element empty enter env error event example export factory fake
    field file filter find first form format from function get goes group handle header here hidden home host http image
    import index info init input insert item java json key label last layout lib line link list load local log main
    manager map message method model module name new next node none null number object open option order org output
    page parse pass path placeholder post print process project proxy public python query read redacted release remove
    replace report request required resource response result sample save script search secret select server service
    session set size source src start state static status store stream string style system table task test text the
    this time title todo token type unknown update url user util value version view web window with word work write your
    """.split())
