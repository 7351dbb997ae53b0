"""PII types: detection patterns, validation and format-preserving pseudonymization."""

import re
from collections.abc import Callable
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from corate.llm.feistel import Permutation

# Supported date ordinals. Values outside this range are not treated as dates, and pseudonymized
# dates stay within it.
DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
MONTHS = (
    "January February March April May June July August September October November December"
).split()
# IPv4 octet ranges by number of digits.
OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
HEX = digits + "abcdef"

_MONTH = "|".join(f"{name[:3]}(?:{name[3:]})?" for name in MONTHS)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SSN = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
_KEY_PREFIX = r"AKIA|ASIA|gh[pousr]_|sk[-_]|xox[abprs]-"
# Prevent a number from matching inside a word or a longer dotted number.
_with_boundaries = r"(?<![^\W_])(?<!\d\.)(?:{})(?![^\W_]|\.\d)".format


class PiiType(NamedTuple):
    """A regex and a function that pseudonymizes its matches, leaving invalid ones unchanged."""

    pattern: str
    pseudonym: Callable[[str, Permutation], str]


def luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit to append to a partial card number."""
    weighted_digits = [
        int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload))
    ]
    return str(-sum(value // 10 + value % 10 for value in weighted_digits) % 10)


def _pseudonymize_card(value: str, permutation: Permutation) -> str:
    """Pseudonymize a card number, preserving the leading network digit and Luhn validity."""
    number = re.sub(r"\D", "", value)
    if number[-1] != luhn_check_digit(number[:-1]):
        return value
    payload = number[0] + _permute_alphanumerics(
        f"card {number[0]}", number[1:-1], permutation
    )
    return _fill_template(value, payload + luhn_check_digit(payload))


def _pseudonymize_iban(value: str, permutation: Permutation) -> str:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""
    compact = value.replace(" ", "")
    country, account = compact[:2], compact[4:]

    def build_iban(account: str) -> str:
        number = int(
            "".join(str(int(character, 36)) for character in f"{account}{country}00")
        )
        return f"{country}{98 - number % 97:02d}{account}"

    if compact != build_iban(account):
        return value
    return _fill_template(
        value,
        build_iban(_permute_alphanumerics(f"iban {country}", account, permutation)),
    )


def _pseudonymize_ssn(value: str, permutation: Permutation) -> str:
    return _permute_alphanumerics("ssn", value, permutation, re.compile(_SSN).fullmatch)


def _pseudonymize_phone(value: str, permutation: Permutation) -> str:
    """Pseudonymize a phone number, preserving its country prefix and North American dialability."""
    number = re.sub(r"\D", "", value)
    if value.startswith("+") and number[0] != "1":
        rest = _permute_alphanumerics(f"phone {number[:2]}", number[2:], permutation)
        return _fill_template(value, number[:2] + rest)

    def is_dialable(national: str) -> bool:
        return national[0] >= "2" and national[3] >= "2"

    was_dialable = is_dialable(number[-10:])
    national = _permute_alphanumerics(
        "phone 1", number[-10:], permutation, lambda n: is_dialable(n) == was_dialable
    )
    return _fill_template(value, number[:-10] + national)


def _pseudonymize_ipv4(value: str, permutation: Permutation) -> str:
    octets = value.split(".")
    domains = [OCTETS[len(octet)] for octet in octets]
    return ".".join(
        map(str, permutation.apply("ipv4", list(map(int, octets)), domains))
    )


def _pseudonymize_date(value: str, permutation: Permutation) -> str:
    """Permute the date's ordinal, so the same date maps consistently across formats.

    Single-digit months and days stay single-digit, and days above 12 stay above 12, so the output
    has the same format and parses in the same field order. Slash-separated dates are parsed
    month-first unless the first field cannot be a month.
    """
    fields = re.findall(r"\w+", value)
    day_first = "/" in value and 12 < int(fields[0]) < 100
    month_first = fields[0].isalpha() or "/" in value and not day_first
    order = "ymd" if re.match(r"\d{4}", value) else "mdy" if month_first else "dmy"
    raw_parts = dict(zip(order, fields))
    month_names = [name[:3] if len(raw_parts["m"]) == 3 else name for name in MONTHS]
    try:
        month = (
            int(raw_parts["m"])
            if raw_parts["m"].isdigit()
            else month_names.index(raw_parts["m"]) + 1
        )
        old_ordinal = date(int(raw_parts["y"]), month, int(raw_parts["d"])).toordinal()
    except ValueError:
        return value
    if old_ordinal not in DAYS:
        return value

    def get_format_flags(ordinal: int) -> tuple[bool, bool, bool]:
        parsed = date.fromordinal(ordinal)
        return parsed.month > 9, parsed.day > 9, parsed.day > 12

    (new_ordinal,) = permutation.apply(
        "date",
        [old_ordinal],
        [DAYS],
        lambda candidate: get_format_flags(*candidate) == get_format_flags(old_ordinal),
    )
    new_date = date.fromordinal(new_ordinal)
    new_parts = {
        key: str(n).zfill(len(raw_parts[key]))
        for key, n in zip("ymd", new_date.timetuple())
    }
    if raw_parts["m"].isalpha():
        new_parts["m"] = month_names[new_date.month - 1]
    return re.sub(r"\w+", "{}", value).format(*map(new_parts.get, order))


def _pseudonymize_email(value: str, permutation: Permutation) -> str:
    """Pseudonymize an email address, preserving the TLD. Case variants map consistently."""
    rest, _, tld = value.rpartition(".")
    return f"{_permute_alphanumerics(f'email {tld.lower()}', rest, permutation)}.{tld}"


def _pseudonymize_api_key(value: str, permutation: Permutation) -> str:
    prefix = re.match(_KEY_PREFIX, value)[0]
    return prefix + _permute_alphanumerics(
        f"key {prefix}", value[len(prefix) :], permutation
    )


def _pseudonymize_credential(value: str, permutation: Permutation) -> str:
    """Pseudonymize an assigned secret, preserving its key name and whether it is hexadecimal."""
    prefix, secret = re.fullmatch(r"""([^=:]*.[ \t]*["']?)(.*)""", value).groups()
    is_hex = re.compile("[0-9a-fA-F]+").fullmatch
    if is_hex(secret):
        return prefix + _pseudonymize_hex(secret, permutation)
    return prefix + _permute_alphanumerics(
        "secret", secret, permutation, lambda candidate: not is_hex(candidate)
    )


def _pseudonymize_hex(value: str, permutation: Permutation) -> str:
    alphabets = (digits, HEX[10:])
    return _permute_alphanumerics(
        "hexadecimal", value, permutation, alphabets=alphabets
    )


def _permute_alphanumerics(
    tweak: str,
    value: str,
    permutation: Permutation,
    is_valid: Callable[[str], object] = lambda value: True,
    alphabets: tuple[str, str] = (digits, ascii_lowercase),
) -> str:
    """Permute all digits and letters jointly, preserving each character's class and case."""
    characters = [character.lower() for character in re.findall("[0-9A-Za-z]", value)]
    domains = [alphabets[character.isalpha()] for character in characters]
    permuted = permutation.apply(
        tweak, characters, domains, lambda c: is_valid(_fill_template(value, c))
    )
    return _fill_template(value, permuted)


def _fill_template(template: str, characters: str | list[str]) -> str:
    """Replace the template's digits and letters with ``characters``, matching its case."""
    char_iter = iter(characters)

    def replace_char(match: re.Match) -> str:
        return (
            next(char_iter).upper() if match[0] in ascii_uppercase else next(char_iter)
        )

    return re.sub("[0-9A-Za-z]", replace_char, template)


# Earlier patterns take precedence when several match at the same position. All quantifiers are
# bounded.
PII_TYPES = {
    "email": PiiType(
        r"(?<![\w.%+-])[\w.%+-]{1,254}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "api_key": PiiType(
        r"\b(?:(?:AKIA|ASIA)[0-9A-Z]{16}\b|(?:gh[pousr]_|sk[-_]|xox[abprs]-)[\w-]{20,4096})",
        _pseudonymize_api_key,
    ),
    "credential": PiiType(
        r"""(?i:password|passwd|secret|token|(?:api|access|secret)[_-]?key)["']?[ \t]{0,8}"""
        r"""(?:=[ \t]{0,8}["']?|:[ \t]{0,8}(?:["']|(?=\S{0,64}\d)))[^\s"']{6,4096}""",
        _pseudonymize_credential,
    ),
    "iban": PiiType(
        r"\b[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?)\b",
        _pseudonymize_iban,
    ),
    "ipv6": PiiType(
        r"(?<![\w:])[0-9a-fA-F]{4}(?:::?[0-9a-fA-F]{1,4}){2,7}(?![\w:])",
        _pseudonymize_hex,
    ),
    "ipv4": PiiType(
        _with_boundaries(rf"{_OCTET}(?:\.{_OCTET}){{3}}"), _pseudonymize_ipv4
    ),
    "ssn": PiiType(_with_boundaries(_SSN), _pseudonymize_ssn),
    "card": PiiType(
        _with_boundaries(r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"),
        _pseudonymize_card,
    ),
    "phone": PiiType(
        _with_boundaries(
            r"(?:1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
            r"|\+1(?:[ .()-]{0,2}\d){10}|\+[2-9](?:[ .()-]{0,2}\d){7,14}"
        ),
        _pseudonymize_phone,
    ),
    "date": PiiType(
        _with_boundaries(
            r"\d{4}/\d\d/\d\d|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4}"
            rf"|\d\d? (?:{_MONTH}) \d{{4}}|(?:{_MONTH}) \d\d?,? \d{{4}}"
        )
        + r"|(?<![\w-])\d{4}-\d\d-\d\d(?!\d)",
        _pseudonymize_date,
    ),
}
