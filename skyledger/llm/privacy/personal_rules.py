"""Regex rules and validators for PII: email addresses, IP addresses, card numbers and phone numbers."""

import re

from skyledger.llm.privacy.spans import SpanRule


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def has_card_length(value: str) -> bool:
    return 13 <= len(extract_digits(value)) <= 19


def is_card(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        has_card_length(value)
        and sum(product // 10 + product % 10 for product in weighted) % 10 == 0
    )


def is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def is_ip(value: str) -> bool:
    """Return whether the value is an IPv4 address, including the defanged ``[.]`` form used in security reports."""
    octets = [
        re.fullmatch("0*([0-9]{1,3})", part)
        for part in value.replace("[.]", ".").split(".")
    ]
    return len(octets) == 4 and all(octet and int(octet[1]) <= 255 for octet in octets)


def is_email(value: str) -> bool:
    """Return whether the value is an email address, allowing obfuscations such as ``[at]`` and ``(dot)``."""
    normalized = re.sub(
        r" ?[\[(]dot[\])] ?", ".", re.sub(r" ?[\[(]at[\])] ?| @ ", "@", value)
    )
    return re.fullmatch(r"[\w.%+-]+@[\w-]+(\.[\w-]+)+", normalized) is not None


def is_grouped_phone(value: str) -> bool:
    """Check for a phone number with separators. Bare digits and values with 3+ dots are rejected as ambiguous."""
    is_grouped = re.fullmatch(r"[+(]*[0-9]+([ ()./-]+[0-9]+)+", value) is not None
    return is_phone(value) and is_grouped and value.count(".") < 3


# Common formats for each kind of PII.
PII_RULES = (
    SpanRule(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        skip=r"[A-Za-z0-9._%+-]+",
    ),
    SpanRule("ip", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", accepts=is_ip, skip=r"[0-9]+"),
    SpanRule("card", r"[0-9](?:[\x20-]?[0-9])+", accepts=is_card),
    SpanRule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", accepts=is_phone),
)
PII_KINDS = tuple(rule.kind for rule in PII_RULES)

# Validators for tagger predictions. A span can only pass if it contains a match for ANCHOR_PATTERN.
PII_VALIDATORS = {
    "email": is_email,
    "ip": is_ip,
    "card": is_card,
    "phone": is_grouped_phone,
}
ANCHOR_PATTERN = r"[0-9@]|[\[(]at[\])]"
