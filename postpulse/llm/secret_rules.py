"""Patterns for detecting credentials that should be excluded from training data."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple


class SecretRule(NamedTuple):
    """A secret detection rule. The pattern must behave the same in RE2 and ASCII-mode Python `re`.

    Matches are leftmost and non-overlapping. A match is dropped if its capture `group` is shorter
    than `min_length`; the reported span always covers the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A fingerprint of the rule's fields, so editing a rule automatically triggers a rescan."""
        return (
            f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"
        )

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group] or "") >= self.min_length:
                yield match.span()


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with a published format.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("url_password", r"://[A-Za-z0-9._%-]+:[A-Za-z0-9._%!$&*+=~-]{3,}@"),
)

RULES = GENERIC_RULES + FORMAT_RULES
