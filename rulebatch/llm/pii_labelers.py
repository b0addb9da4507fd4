"""Patterns for candidate PII spans, and the labelers that vote on them.

The patterns use possessive quantifiers and match only from the start of a character run, so they
take linear time and do not grow the stack, regardless of run length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers, each written as a regex alternation.
FIRST_NAMES = (
    "Alice|Ana|Andrea|Andreas|Anna|Antonio|Barbara|Bob|Camille|Carlos|Carmen|Charles|Claire|Daniel|"
    "David|Elizabeth|Emily|Emma|Francisco|Hans|Isabel|Jacques|James|Jane|Javier|Jean|Jennifer|"
    "Jessica|John|Jorge|José|Joseph|Juan|Julia|Jürgen|Karen|Klaus|Laura|Linda|Luis|Manuel|Maria|"
    "María|Marie|Mary|Michael|Michel|Mohammed|Monika|Nathalie|Patricia|Paul|Pedro|Peter|Philippe|"
    "Pierre|Richard|Robert|Sabine|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|William|Wolfgang"
)
TOP_LEVEL_DOMAINS = (
    "ca|ch|cl|co|com|de|edu|es|eu|fr|gov|info|io|it|me|mx|net|nl|org|uk|us"
)
CALLING_CODES = "1|7|3[0-49]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
CARD_ISSUERS = "2[2-7]|3[4-8]|4|5[1-5]|6011|62|65"
IBAN_COUNTRIES = "AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT|SE"
KEY_PREFIXES = "AIza|AKIA|gh[opsu]_|glpat-|[ps]k_live_|sk-|xox[bp]-"
STREET_TYPES = "Ave|Avenue|Blvd|Boulevard|Drive|Lane|Rd|Road|St|Street"
NON_PERSON_WORDS = (
    "Act|Airport|Award|College|Foundation|Hospital|Inc|License|Ltd|Park|University"
)

# Context words indicating that the following number or hash is not PII.
NON_PII_CUES = (
    "checksum|commit|digest|doi|hash|invoice|isbn|md5|order|serial|sha[0-9]*|version"
)

_NEVER_MATCH = "(?!)"
_CAPITALIZED = r"\p{Lu}\p{Ll}++"
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|telephone|téléphone"
_MAIL_CUES = "contact|correo|courriel|email|mail|mailto"
_CARD_CUES = (
    "account|amex|card|carte|compte|cuenta|iban|karte|konto|mastercard|tarjeta|visa"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def compute_term(digit, position):
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), compute_term)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(16, 19) & _passes_luhn(value)


def _is_ip(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII. Its candidates are the leftmost matches of ``pattern``.

    ``trigger`` is a cheap prefilter that matches every text containing a candidate. ``layout``
    matches common formats, ``listed`` matches gazetteer entries, and ``cues`` matches preceding
    context words. ``check`` returns whether a value is valid, or null if unknown.
    """

    name: str
    pattern: str
    trigger: str = "[0-9]"
    layout: str = _NEVER_MATCH
    listed: str = _NEVER_MATCH
    cues: str = _NEVER_MATCH
    check: Callable[[Column], Column] = lambda value: F.lit(None).cast("boolean")


# Candidates of these kinds are PII unless they fail validation, regardless of the votes.
BASE_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        layout=r"^\w.*\.[A-Za-z]{2,}$",
        listed=rf"(?i)\.(?:{TOP_LEVEL_DOMAINS})$",
        cues=_MAIL_CUES,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        layout=r"^[1-9][0-9]{0,2}(?:\.[0-9]{1,3}){3}$",
        cues="address|client|host|ip|server",
        check=_is_ip,
    ),
    PiiKind(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        layout=r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
        listed=f"^(?=.{{13}})(?:{CARD_ISSUERS})",
        cues=_CARD_CUES,
        check=_is_card,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        layout=r"^\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{1,4}+\)?){2,6}$",
        listed=rf"^\+(?:{CALLING_CODES})",
        cues=_PHONE_CUES,
        check=_is_phone,
    ),
)

# Candidates of these kinds are accepted or rejected by the classifier.
VOTED_KINDS = (
    PiiKind(
        "account",
        r"(?<![0-9A-Za-z])(?:[0-9]{13,19}"
        r"|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
        r"|[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9]{1,3})?)(?![0-9A-Za-z])",
        layout="^(?:[A-Z]|(?:[0-9][ -]?){15,16}$)",
        listed=f"^(?:{CARD_ISSUERS}|{IBAN_COUNTRIES})",
        cues=_CARD_CUES,
        check=lambda value: F.when(value.rlike("^[0-9]"), _passes_luhn(value)),
    ),
    PiiKind(
        "local_phone",
        r"(?=[(0-9])(?<![0-9A-Za-z-])"
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])?[0-9]{3}[.-][0-9]{4}(?![0-9-])",
        layout=r"^\(?[0-9]{3}\W+[0-9]{3}\W",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "national_id",
        r"(?=[0-9])(?<![0-9.-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{1,2}(?:\.?[0-9]{3}){2}-[0-9Kk])"
        r"(?![0-9A-Za-z-])",
        layout=r"-.*-|\..*\.",
        cues="dni|id|passport|run|rut|security|ssn",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        listed=f"^(?:{KEY_PREFIXES})",
        cues="apikey|authorization|bearer|clave|key|passwd|password|passwort|secret|token",
    ),
    PiiKind(
        "street_address",
        rf"(?=[0-9])\b[0-9]{{1,5}} (?:{_CAPITALIZED} ){{1,3}}(?:{STREET_TYPES})\b",
        listed=f" (?:{STREET_TYPES})$",
        cues="address|deliver|lives|resides",
    ),
    PiiKind(
        "spelled_email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?: ?[(\[]dot[)\]] ?|\.)[\w-]++)++",
        trigger=r"[(\[]",
        listed=rf"(?i)\b(?:{TOP_LEVEL_DOMAINS})$",
        cues=_MAIL_CUES,
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}}\p{{Ll}})(?:\b(?:{FIRST_NAMES}) |(?<=\b(?:Dr|Mr|Mrs|Ms|Prof)\. |name is ))"
        rf"{_CAPITALIZED}(?: {_CAPITALIZED})?",
        trigger=r"\p{Lu}\p{Ll}",
        listed=rf"^({FIRST_NAMES}) (?!\1$|(?:.* )?(?:{NON_PERSON_WORDS})$)",
        cues="dear|dr|mr|mrs|ms|name|prof|signed",
    ),
)

KINDS = BASE_KINDS + VOTED_KINDS


def lookup_by_kind(kind_index: Column, value: Callable[[PiiKind], Column]) -> Column:
    """Return ``value(kind)`` for the kind at ``kind_index`` in ``KINDS``."""
    return F.coalesce(
        *(F.when(kind_index == i, value(kind)) for i, kind in enumerate(KINDS))
    )


@dataclass(frozen=True)
class Labeler:
    """A labeling function that emits ``vote`` (1 for PII, -1 for non-PII) if it fires, or abstains.

    ``fires`` receives a struct of ``kind``, ``value``, ``valid``, and the context ``before`` and
    ``after`` the span.
    """

    name: str
    vote: int
    fires: Callable[[Column], Column]


def _matches(
    field: str, pattern: str | Callable[[PiiKind], str]
) -> Callable[[Column], Column]:
    """Build a predicate that matches a span field against a fixed or kind-specific pattern."""
    if isinstance(pattern, str):
        return lambda span: span[field].rlike(pattern)
    return lambda span: lookup_by_kind(
        span.kind, lambda kind: span[field].rlike(pattern(kind))
    )


def _among_last_three_words(cues: str) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+$"


LABELERS = (
    # Regex and validation checks on the value.
    Labeler("usual_layout", 1, _matches("value", lambda kind: kind.layout)),
    Labeler("passes_check", 1, lambda span: span.valid),
    Labeler("fails_check", -1, lambda span: ~span.valid),
    Labeler("repetitive", -1, _matches("value", r"^(\d|\p{L}++)(?:\W*+\1)++$")),
    # Gazetteers.
    Labeler("listed", 1, _matches("value", lambda kind: kind.listed)),
    Labeler("impersonal", -1, _matches("value", f" (?:{NON_PERSON_WORDS})$")),
    # Context.
    Labeler(
        "personal_cue",
        1,
        _matches("before", lambda kind: _among_last_three_words(kind.cues)),
    ),
    Labeler("assigned", 1, _matches("before", """[:=] ?["']$""")),
    Labeler(
        "harmless_cue", -1, _matches("before", _among_last_three_words(NON_PII_CUES))
    ),
    Labeler("within_number_or_path", -1, _matches("before", "(?:[0-9][.,]|/)$")),
)
