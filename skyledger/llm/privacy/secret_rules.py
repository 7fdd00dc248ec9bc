"""Regex rules for secret detection."""

from dataclasses import replace

from skyledger.llm.privacy.spans import SpanRule

# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal keys.
BASE_SECRET_RULES = (
    SpanRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    SpanRule("access", r"AKIA[A-Z0-9]{16,}"),
    SpanRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials in standard formats: PEM private keys, JWTs, passwords in URLs and HTTP Authorization headers.
FORMAT_SECRET_RULES = (
    SpanRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*KEY-----)?",
    ),
    SpanRule("jwt", r"eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", skip=r"eyJ[\w-]+"),
    SpanRule("url_password", r"://[^\s:/@]+:([^\s:/@\[]+)@", group=1, min_chars=3),
    SpanRule(
        "authorization",
        r"(?i:authorization:\x20*(?:bearer|basic))\x20+([\w+/.=~-]{12,})",
        group=1,
    ),
)

SECRET_RULES = BASE_SECRET_RULES + FORMAT_SECRET_RULES

# Redaction masks only the assigned value, whereas reports cover the full assignment, including the name.
REPORT_SECRET_RULES = tuple(
    replace(rule, whole_match=rule.kind == "assign") for rule in SECRET_RULES
)
