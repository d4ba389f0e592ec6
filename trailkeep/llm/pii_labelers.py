"""PII candidate patterns and the noisy labeling functions that vote on their matches.

A candidate is a struct with the `kind` and `value` of a match, and the lowercased context
immediately `before` and `after` it.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches of these kinds are always treated as PII if they pass `is_valid`.
BASE_KINDS = ("email", "ip", "card", "phone")
# Candidates of these kinds are scored by the classifier.
LEARNED_KINDS = (
    "number",
    "mailbox",
    "secret",
    "person",
    "address",
    "account",
    "device",
)

# Gazetteers for English, German, French and Spanish.
_GIVEN_NAMES = """
    alice ana andreas anna antonio barbara carlos carmen charles claire daniel david elizabeth
    emma françois hans isabel james jane javier jean jennifer john josé juan julia klaus laura
    linda lucas luis manuel maria marie mary maría michael nicolas patricia paul peter pierre
    richard robert sabine sarah sophie stefan susan thomas ursula william
""".split()
_SURNAMES = """
    becker bernard brown davis doe dubois durand fernández fischer garcia garcía gonzález johnson
    jones lefebvre lópez martin martínez meyer miller moreau müller pérez rodríguez schmidt
    schneider smith sánchez taylor wagner weber williams wilson
""".split()
_NON_PERSON_WORDS = """
    avenue bank city college commons company county das der die foundation institute international
    kingdom les license los new north public republic road school software south states street the
    this united university version
""".split()
_STREET_WORDS = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|St|Way"
)
_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|glpat-|sk-|[spr]k_live_|xox[abp]-"

# Context keywords that typically precede either PII or a false positive.
_TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra"
_SALUTATIONS = "Ask|Call|Contact|Dear|From|Hello|Hi|Thanks"
_PII_CUES = "account|address|card|e-?mail|fax|iban|lives at|mobile|name|passport|phone|signed|ssn|tel"
_PASSWORD_CUES = "passphrase|passwd|password|pwd"
_SECRET_CUES = f"apikey|bearer|key|secret|token|{_PASSWORD_CUES}"
_NON_PII_CUES = (
    "build|checksum|commit|doi|hash|invoice|isbn|md5|order|sha-?[0-9]*|sku|version"
)

_CAPITALISED = r"\p{Lu}\p{Ll}++"
_LOCAL_PHONE = r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])"
_ASSIGNMENT = "[\"']? ?[=:] ?"
_VALUE_DELIMITERS = "\\s\"',;&"
_HEX = "[0-9A-Fa-f]"

# Cheap whole-text checks that let most documents skip most patterns.
PREFILTERS: dict[str, Callable[[Column], Column]] = {
    "digit": lambda text: text.rlike("[0-9]"),
    "at": lambda text: text.contains("@") | text.contains("[at]"),
    "colon": lambda text: text.contains(":"),
    "assignment": lambda text: text.contains("=") | text.contains(":"),
}


class CandidatePattern(NamedTuple):
    """A candidate regex, applied only to texts that pass the prefilter named by `needs`, if any."""

    kind: str
    needs: str | None
    pattern: str


# Quantifiers are possessive, and matches are anchored to the start of a run or the previous match.
# This gives the same matches as the naive patterns, in linear time and without deep recursion.
CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        "at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidatePattern("ip", "digit", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    CandidatePattern("card", "digit", r"[0-9](?:[\x20-]?[0-9])++"),
    CandidatePattern("phone", "digit", r"\+[0-9][\x20().0-9-]+[0-9]"),
    CandidatePattern("number", "digit", rf"(?=[(0-9])(?<![0-9]){_LOCAL_PHONE}"),
    CandidatePattern(
        "mailbox",
        "at",
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++(?:@| ?\[at\] ?)"
        r"[\p{L}0-9-]++(?:(?:\.| ?\[dot\] ?)[\p{L}0-9-]++)++",
    ),
    CandidatePattern(
        "secret",
        "digit",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
    ),
    # Match shorter values assigned to a secret keyword, excluding placeholders. Except for quoted
    # passwords, require a digit to distinguish them from prose and code identifiers.
    CandidatePattern(
        "secret",
        "assignment",
        rf"(?<=[=:\"' ])(?<=[=:].{{0,2}})(?<=(?i:{_SECRET_CUES}){_ASSIGNMENT}[\"']?)(?![=:$<{{*%\[])"
        rf"(?:(?=[^{_VALUE_DELIMITERS}0-9]{{0,64}}+[0-9])|(?<=(?i:{_PASSWORD_CUES}){_ASSIGNMENT}[\"']))"
        rf"[^{_VALUE_DELIMITERS}]{{6,}}(?<![.)\]}}])",
    ),
    CandidatePattern(
        "account",
        "digit",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
    CandidatePattern(
        "device",
        "colon",
        rf"(?<![\w:])(?:{_HEX}{{0,4}}+:){{2,7}}{_HEX}{{1,4}}(?![\w:])",
    ),
    CandidatePattern(
        "person",
        None,
        rf"\p{{Lu}}(?<!\p{{L}}.)(?:(?<=(?:{_TITLES})\.? .)\p{{Ll}}++(?: {_CAPITALISED})*+"
        rf"|\p{{Ll}}++(?= \p{{Lu}})(?<!{_TITLES}|{_SALUTATIONS})(?: {_CAPITALISED})++)",
    ),
    CandidatePattern(
        "address",
        "digit",
        rf"[0-9](?<!\w.)[0-9]{{0,4}}(?: {_CAPITALISED}){{1,3}} (?:{_STREET_WORDS})\b",
    ),
)


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def is_valid(kind: Column, value: Column) -> Column:
    """Return whether a match has a base kind and passes validation for that kind."""
    digit_count = F.length(extract_digits(value))
    octet_regex = "^0*(1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])$"
    return (
        F.when(
            kind == "ip",
            F.forall(F.split(value, r"\."), lambda part: part.rlike(octet_regex)),
        )
        .when(
            kind == "card",
            digit_count.between(12, 19) & _passes_luhn(extract_digits(value)),
        )
        .when(kind == "phone", digit_count.between(9, 15))
        .otherwise(kind == "email")
    )


def _passes_luhn(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(number), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


Test = Callable[[Column], Column]


class Labeler(NamedTuple):
    """A labeling function that casts `vote` (1 for PII, -1 for non-PII) when `test` is true.

    `accuracy` is the labeler's prior accuracy, before training on any text.
    """

    name: str
    vote: int
    accuracy: float
    test: Test


def _value_matches(pattern: str, *kinds: str) -> Test:
    return lambda candidate: candidate["kind"].isin(*kinds) & candidate["value"].rlike(
        pattern
    )


def _preceded_by(cues: str) -> Test:
    pattern = (
        rf"(?<![a-z])(?:{cues.lower()})(?: (?:number|no|is))*[^\p{{L}}0-9\n]{{1,5}}\z"
    )
    return lambda candidate: candidate["before"].rlike(pattern)


def _name_in_gazetteer(gazetteer: list[str]) -> Test:
    def predicate(candidate: Column) -> Column:
        name_parts = F.split(F.lower(candidate["value"]), " ")
        entries = F.split(F.lit(" ".join(gazetteer)), " ")
        return (candidate["kind"] == "person") & F.arrays_overlap(name_parts, entries)

    return predicate


def _is_inside_token(candidate: Column) -> Column:
    has_suffix = candidate["after"].rlike(r"^([a-z_]|[.,][0-9])")
    has_prefix = candidate["before"].rlike(r"[a-z_/]\z")
    return (candidate["kind"] == "number") & (has_suffix | has_prefix)


def _is_iban(candidate: Column) -> Column:
    """Check that an IBAN is 1 mod 97 with its first four characters moved last and A-Z as 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(
        F.replace(candidate["value"], F.lit(" ")), "^(.{4})(.*)", "$2$1"
    )
    return (candidate["kind"] == "account") & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


_NUMERIC_KINDS = ("card", "phone", "number")
_CARD_PATTERN = r"(?<![0-9])(?:[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"
_IPV6_PATTERN = f"^[23Ff]{_HEX}{{3}}(.*::.*|(:{_HEX}+){{7}})$"

LABELERS = (
    # Regex labelers.
    Labeler("card_layout", 1, 0.85, _value_matches(_CARD_PATTERN, *_NUMERIC_KINDS)),
    Labeler(
        "phone_layout",
        1,
        0.85,
        _value_matches(rf"^(\+[0-9]{{1,3}} )?{_LOCAL_PHONE}", *_NUMERIC_KINDS),
    ),
    Labeler(
        "social_security_layout",
        1,
        0.85,
        _value_matches(r"^\d{3}-\d{2}-\d{4}$", "number"),
    ),
    Labeler(
        "mailbox_layout",
        1,
        0.9,
        _value_matches(r"[.\] ]\p{L}{2,24}$", "email", "mailbox"),
    ),
    Labeler("hex_key_layout", 1, 0.7, _value_matches("^[0-9A-Fa-f]{32,}$", "secret")),
    Labeler("iban_checksum", 1, 0.95, _is_iban),
    Labeler("ipv6_layout", 1, 0.9, _value_matches(_IPV6_PATTERN, "device")),
    Labeler(
        "mac_layout",
        1,
        0.85,
        _value_matches(f"^({_HEX}{{2}}:){{5}}{_HEX}{{2}}$", "device"),
    ),
    Labeler("clock_time", -1, 0.95, _value_matches(r"^\d\d?:\d\d:\d\d$", "device")),
    Labeler(
        "date",
        -1,
        0.9,
        _value_matches(
            r"^(19|20)\d\d(-\d\d-\d\d\b|[ -](19|20)\d\d\b)", *_NUMERIC_KINDS
        ),
    ),
    Labeler("round_number", -1, 0.9, _value_matches("0{7}$", *_NUMERIC_KINDS)),
    Labeler(
        "heading", -1, 0.9, _value_matches(r"^(\S++ ){4}|^(\S++) \2( |$)", "person")
    ),
    # Gazetteer labelers.
    Labeler("given_name", 1, 0.8, _name_in_gazetteer(_GIVEN_NAMES)),
    Labeler("surname", 1, 0.75, _name_in_gazetteer(_SURNAMES)),
    Labeler("impersonal_word", -1, 0.9, _name_in_gazetteer(_NON_PERSON_WORDS)),
    Labeler("street_word", 1, 0.85, _value_matches(f" ({_STREET_WORDS})$", "address")),
    Labeler("key_prefix", 1, 0.95, _value_matches(f"^({_KEY_PREFIXES})", "secret")),
    # Context labelers.
    Labeler(
        "personal_cue",
        1,
        0.85,
        _preceded_by(f"{_TITLES}|dear|call|contact|{_PII_CUES}"),
    ),
    Labeler("secret_cue", 1, 0.9, _preceded_by(_SECRET_CUES)),
    Labeler("impersonal_cue", -1, 0.95, _preceded_by(_NON_PII_CUES)),
    Labeler("inside_token", -1, 0.8, _is_inside_token),
)

# Classifier features in addition to the candidate's kind and the labeler votes.
AUXILIARY_FEATURES: dict[str, Test] = {
    "quoted": lambda candidate: candidate["before"].rlike("[\"']\\z"),
    "assigned": lambda candidate: candidate["before"].rlike("[=:][ \"']*\\z"),
    "long": lambda candidate: F.length(candidate["value"]) > 24,
}
