"""Format-preserving pseudonyms for personal data.

A value that passes its validation is numbered among all valid values of its kind, the number goes
through a keyed Feistel permutation, and the result is written in the value's own layout. So a
pseudonym is valid too, equal values get equal pseudonyms in all documents without any lookup table
or shuffle, and different values never merge.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Callable
from datetime import date
from functools import partial
from ipaddress import IPv6Address
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import require_at_least
from basketcover.llm.documents import temp_column_name
from basketcover.llm.feistel import permute, unpermute

MIN_KEY_BYTES = 16
HEX_DIGITS = "0123456789abcdef"
FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()

# The English month names, which are also recognised by their first three letters.
MONTHS = """
    January February March April May June July August September October November December
""".split()
MONTH_NUMBERS = {
    form: n for n, name in enumerate(MONTHS, 1) for form in (name, name[:3])
}
MONTH_PATTERN = f"(?:{'|'.join(MONTH_NUMBERS)})"

# The layouts of each kind of value. An earlier kind takes precedence.
PII_PATTERNS = {
    "email": r"(?<![.%+-])[\w.%+-]{1,64}+@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}",
    "iban": r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)",
    "ipv4": r"(?<![0-9]\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}",
    "ipv6": r"[23Ff][0-9A-Fa-f]{3}(?:::?[0-9A-Fa-f]{1,4}){2,7}",
    "date": (
        r"[0-9]{4}(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}"
        r"|(?:[0-9]{1,2}/){2}[0-9]{4}|(?:[0-9]{1,2}\.){2}[0-9]{4}"
        rf"|[0-9]{{1,2}} {MONTH_PATTERN} [0-9]{{4}}|{MONTH_PATTERN} [0-9]{{1,2}},? [0-9]{{4}}"
    ),
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "phone": (
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\)[^\w\n]{0,4}|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
        r"|\+[0-9]{1,3}(?:[ .-]?\(?[0-9]\)?){7,12}"
    ),
    "card": (
        r"(?<![0-9]\.)[2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})"
    ),
}
ANY_PII_PATTERN = "|".join(
    f"(?P<{kind}>{layout})" for kind, layout in PII_PATTERNS.items()
)
# A value stands apart from words and longer numbers; only a time may follow it directly.
CANDIDATE_PATTERN = re.compile(
    rf"(?<!\w)(?:{ANY_PII_PATTERN})(?:(?!\w|\.[0-9])|(?=T[0-9]{{2}}:))"
)

# Maps a number below a size to another one.
Permutation = Callable[[int, int], int]


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Every row of ``docs`` with pseudonyms in its ``text``, and their number by kind in ``pii``.

    The kinds are those of ``LAYOUTS``. Cards and IBANs need right check digits, dates must exist,
    and so on; what fails stays as it is, but is searched for a valid value that it overlaps. No
    value is its own pseudonym.

    Only ``text`` is read, in full, so repeated rows change alike. Null and empty texts stay as they
    are. Other columns pass through unless ``pii`` replaces one. An empty table stays empty.
    """
    return _rewrite_documents(docs, key, permute)


def depseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Undo ``pseudonymise``.

    A date may come back with other leading zeros or with its month spelled out. A pseudonym is
    misread if, by chance, it forms a valid value together with a number right beside it.
    """
    return _rewrite_documents(docs, key, unpermute)


def _rewrite_documents(
    docs: DataFrame, key: bytes, cipher: Callable[..., int]
) -> DataFrame:
    require_at_least(MIN_KEY_BYTES, key_bytes=len(key))
    shuffles = {kind: partial(cipher, key=key, tweak=kind) for kind in PII_PATTERNS}
    record = pa.struct({"text": pa.string(), "pii": pa.map_(pa.string(), pa.int64())})

    @F.arrow_udf("text string, pii map<string, bigint>")
    def rewrite(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_rewrite_text(text.as_py() or "", shuffles) for text in texts], record
        )

    # Texts that cannot hold a value do not leave the JVM.
    name = temp_column_name()
    suspect = F.when(F.col("text").rlike("[0-9@]"), F.col("text"))
    results = {
        "text": F.coalesce(F.col(name)["text"], "text"),
        "pii": F.col(name)["pii"],
    }
    return docs.withColumn(name, rewrite(suspect)).withColumns(results).drop(name)


def _rewrite_text(
    text: str, shuffles: dict[str, Permutation]
) -> tuple[str | None, list]:
    """The new text, or None if nothing changed, and the counts by kind."""
    counts = Counter()
    pieces = []
    copied = 0
    position = 0
    while match := CANDIDATE_PATTERN.search(text, position):
        position = match.start() + 1
        if valid := _find_longest_valid_match(match, shuffles):
            match, pseudonym = valid
            counts[match.lastgroup] += 1
            pieces += [text[copied : match.start()], pseudonym]
            copied = position = match.end()
    return "".join([*pieces, text[copied:]]) if counts else None, sorted(counts.items())


def _find_longest_valid_match(
    match: re.Match, shuffles: dict[str, Permutation]
) -> tuple[re.Match, str] | None:
    """The match and its pseudonym, less any last groups that were only the words after a value."""
    while match:
        if pseudonym := REWRITERS[match.lastgroup](match[0], shuffles[match.lastgroup]):
            return match, pseudonym
        shorter = match[0].rpartition(" ")[0]
        match = CANDIDATE_PATTERN.match(
            match.string, match.start(), match.start() + len(shorter)
        )
    return None


def _extract_alphanumerics(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _apply_format(symbols: str, like: str) -> str:
    supply = iter(symbols)
    return "".join(
        next(supply) if character.isalnum() else character for character in like
    )


def _get_alphabet(symbol: str) -> str:
    """The characters of the same category nearby, such as 0-9, a-z or A-Z."""
    first = ord(symbol) & ~0x7F
    category = unicodedata.category(symbol)
    nearby = map(chr, range(first, first + 0x80))
    return "".join(other for other in nearby if unicodedata.category(other) == category)


def _permute_symbols(symbols: str, shuffle: Permutation) -> str:
    return _permute_mixed_radix(
        symbols, [_get_alphabet(symbol) for symbol in symbols], shuffle
    )


def _permute_mixed_radix(
    symbols: str, alphabets: list[str], shuffle: Permutation
) -> str:
    """Read the symbols as one number whose digits each have their own alphabet, and shuffle it."""
    number, size = 0, 1
    for symbol, alphabet in zip(symbols, alphabets):
        number = number + size * alphabet.index(symbol)
        size = size * len(alphabet)
    number, shuffled = shuffle(number, size), ""
    for alphabet in alphabets:
        number, digit = divmod(number, len(alphabet))
        shuffled += alphabet[digit]
    return shuffled


def _rewrite_email(value: str, shuffle: Permutation) -> str | None:
    mailbox, _, domain = value.partition("@")
    if not (symbols := _extract_alphanumerics(mailbox)):
        return None
    return f"{_apply_format(_permute_symbols(symbols, shuffle), mailbox)}@{domain}"


def _rewrite_iban(value: str, shuffle: Permutation) -> str | None:
    def with_check_digits(account: str) -> str:
        number = int(
            "".join(str(int(symbol, 36)) for symbol in f"{account}{value[:2]}00")
        )
        return f"{value[:2]}{98 - number % 97:02}{account}"

    symbols = _extract_alphanumerics(value)
    if symbols != with_check_digits(symbols[4:]):
        return None
    return _apply_format(
        with_check_digits(_permute_symbols(symbols[4:], shuffle)), value
    )


def _rewrite_ipv4(value: str, shuffle: Permutation) -> str | None:
    octets = [int(octet) for octet in value.split(".")]
    if max(octets) > 255 or ".".join(map(str, octets)) != value:
        return None
    return ".".join(map(str, shuffle(int.from_bytes(octets), 1 << 32).to_bytes(4)))


def _rewrite_ipv6(value: str, shuffle: Permutation) -> str | None:
    """Each group keeps its number of significant digits, so all spellings of an address link."""
    try:
        IPv6Address(value)
    except ValueError:
        return None
    significant = re.compile(f"[{HEX_DIGITS[1:]}][{HEX_DIGITS}]*")
    rest = value[4:].lower()
    if not (groups := significant.findall(rest)):
        return None
    alphabets = [
        HEX_DIGITS if place else HEX_DIGITS[1:]
        for group in groups
        for place in range(len(group))
    ]
    supply = iter(_permute_mixed_radix("".join(groups), alphabets, shuffle))
    rest = significant.sub(lambda group: "".join(islice(supply, len(group[0]))), rest)
    return value[:4] + (rest.upper() if value.isupper() else rest)


def _rewrite_date(value: str, shuffle: Permutation) -> str | None:
    """Year-month-day if the year is first; month-day-year with slashes or a leading month name."""
    written = re.findall(r"\w+", value)
    if value[:4].isdigit():
        order = "year", "month", "day"
    elif value[0].isalpha() or "/" in value:
        order = "month", "day", "year"
    else:
        order = "day", "month", "year"
    fields = dict(zip(order, written))
    numbers = {
        name: MONTH_NUMBERS.get(field) or int(field) for name, field in fields.items()
    }
    try:
        ordinal = date(**numbers).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= ordinal <= LAST_DAY:
        return None
    day = date.fromordinal(
        FIRST_DAY + shuffle(ordinal - FIRST_DAY, LAST_DAY - FIRST_DAY + 1)
    )
    if fields["month"].isalpha():
        month = MONTHS[day.month - 1][: None if fields["month"] in MONTHS else 3]
        width = 2 if fields["day"].startswith("0") else 1
    else:
        month, width = day.month, min(map(len, written))
    parts = {"year": day.year, "month": month, "day": day.day}
    supply = (str(parts[name]).zfill(width) for name in order)
    return re.sub(r"\w+", lambda _: next(supply), value)


def _rewrite_ssn(value: str, shuffle: Permutation) -> str | None:
    """No part of a US social security number is 0, and the areas 666 and 900-999 are not issued."""
    area, group, serial = map(int, value.split("-"))
    if not (area and group and serial) or area == 666 or area >= 900:
        return None
    number = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(shuffle(number, 898 * 99 * 9999), 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _rewrite_phone(value: str, shuffle: Permutation) -> str:
    """The start of the country code stays, so a North American number links with or without +1."""
    digits = _extract_alphanumerics(value)
    kept = 0 if value[0] != "+" else 1 if digits[0] in "17" else 2
    return _apply_format(
        digits[:kept] + _permute_symbols(digits[kept:], shuffle), value
    )


def _rewrite_card(value: str, shuffle: Permutation) -> str | None:
    """The first digit names the card network and stays; the last is the Luhn check digit."""

    def with_check_digit(digits: str) -> str:
        terms = (
            int(digit) * (2 - place % 2) for place, digit in enumerate(reversed(digits))
        )
        return digits + str(-sum(sum(divmod(term, 10)) for term in terms) % 10)

    digits = _extract_alphanumerics(value)
    if digits != with_check_digit(digits[:-1]):
        return None
    return _apply_format(
        with_check_digit(digits[0] + _permute_symbols(digits[1:-1], shuffle)), value
    )


REWRITERS = {
    "email": _rewrite_email,
    "iban": _rewrite_iban,
    "ipv4": _rewrite_ipv4,
    "ipv6": _rewrite_ipv6,
    "date": _rewrite_date,
    "ssn": _rewrite_ssn,
    "phone": _rewrite_phone,
    "card": _rewrite_card,
}
