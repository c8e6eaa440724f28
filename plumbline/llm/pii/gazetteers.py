"""Lookup lists of known names and prefixes used by the PII labellers."""

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    james john robert michael william david richard joseph thomas charles daniel paul peter george
    mary patricia jennifer linda elizabeth susan sarah emma emily anna alice jane laura olivia
    hans klaus wolfgang stefan andreas lukas ursula monika petra sabine
    jean pierre michel philippe nicolas louis marie nathalie isabelle sophie
    antonio manuel francisco juan carlos javier maria carmen ana lucia
""".split()

# Common family names in the same languages.
FAMILY_NAMES = """
    smith johnson williams brown jones miller davis wilson taylor anderson moore jackson doe
    müller schmidt schneider fischer weber meyer wagner becker
    martin bernard dubois durand moreau lefebvre
    garcia rodriguez gonzalez fernandez lopez martinez sanchez perez
""".split()

# Street name suffixes.
STREET_TYPES = (
    "street st avenue ave road rd boulevard blvd lane ln drive dr court way".split()
)

# The most common top-level domains.
TOP_LEVEL_DOMAINS = (
    "com org net edu gov io info de fr es uk it nl ch ca au jp cn br in".split()
)

# The leading digits of Visa, Mastercard, American Express, JCB, Discover and UnionPay cards.
CARD_ISSUERS = "4 51 52 53 54 55 22 23 24 25 26 27 34 37 35 6011 65 62".split()

# International dialling codes.
DIALLING_CODES = "1 7 31 32 33 34 39 41 43 44 46 48 49 52 55 61 81 82 86 91".split()

# Countries that issue IBANs.
IBAN_COUNTRIES = (
    "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE".split()
)

# Documented access key prefixes of widely used services.
KEY_PREFIXES = "AKIA ASIA AIza ghp_ gho_ glpat- xoxb- xoxp- sk_live_ sk-".split()

# Placeholder passwords used in documentation.
PLACEHOLDERS = (
    "password changeme example redacted required optional xxxxxx xxxxxxxx".split()
)
