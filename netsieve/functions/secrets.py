"""Detect credentials by name and mask them in IOS-style configuration text."""

import operator
import os
import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SECRET = "<secret>"

# Words and phrases that flag a key or config token as sensitive during a scan.
MARKERS = ("password", "secret", "key string")

# Loading is stricter than scanning. A name is a potential credential if it contains one of these
# words, or ends in "key" or "community" without a non-secret qualifier immediately before it.
_CREDENTIAL_WORDS = (
    "[a-z]*(?:password|passwd|passphrase|username)[a-z]*",
    "[a-z]*secret",
    "pass",
    "pwd?",
    "user",
    "login",
    "token",
    "cred(?:ential)?",
    "psk",
    "key ?string",
    "(?:api|auth|priv|private|shared) ?key",
    "snmp (?:[a-z]+ )*communit(?:y|ie)",
    "community string",
)
_NON_SECRET_QUALIFIERS = ("gre", "tunnel", "sort", "partition", "public", "bgp")

_WORD_BREAK = "[^A-Za-z]++|(?<=[a-z])(?=[A-Z])"
_URL_PASSWORD = "://[^ /][^ /:]*+:([^ /][^ /@]*+)@"
_URL_LOGIN = r"(://)[^ /\n]+(?=@)"

# On any line, everything after one of these keywords is secret.
_GLOBAL_SECRET_KEYWORDS = ("username", "key-string", "secret", "password", "community")

# These keywords introduce a secret only in commands, not in free text.
_COMMAND_SECRET_KEYWORDS = (
    "authentication-key",
    "message-digest-key",
    "pre-shared-key",
    "server-key",
    "session-key",
    "wpa-psk",
    "passphrase",
    r"key(?! (?:chain|generate) )(?:(?<!\n {1,8}key)|(?! [0-9]++(?![^\n])))",
    r"snmp-server (?:host [^ \n]++|user)",
    "(?:standby|vrrp|glbp)(?: [0-9]++)? authentication",
    "nhrp authentication",
    "ipsec spi",
    "(?:area|domain)-password",
)
_FREE_TEXT_COMMANDS = ("description", "remark", "banner", "hostname")

# "key N" is a key ID in a key chain, but a secret in blocks that start with these keywords.
_SERVER_BLOCK_KEYWORDS = ("tacacs", "radius", "aaa", "crypto")

_CREDENTIAL_PATTERNS = (
    _URL_LOGIN,
    rf"([ \n](?:{'|'.join(_GLOBAL_SECRET_KEYWORDS)}) )[^\n]++",
    rf"(\n(?! *+(?:{'|'.join(_FREE_TEXT_COMMANDS)}) )[^\n]*?"
    rf"(?<![^ \n])(?:{'|'.join(_COMMAND_SECRET_KEYWORDS)}) )[^\n]++",
    rf"(\n(?:{'|'.join(_SERVER_BLOCK_KEYWORDS)}) [^\n]*+(?:\n ++(?!key )[^\n]*+)*+\n ++key )[^\n]++",
)


def mask_credentials(config: Column) -> Column:
    """Replace each credential with ``SECRET``. Expects a marked config with single-spaced words."""
    for pattern in _CREDENTIAL_PATTERNS:
        config = F.regexp_replace(config, pattern, f"$1{SECRET}")
    return config


def _words(name: Column) -> Column:
    """Normalize a name to space-padded lowercase words; ``enablePassword2`` yields two words."""
    return F.lower(
        F.regexp_replace(F.concat(F.lit(" "), name, F.lit(" ")), _WORD_BREAK, " ")
    )


def _marker_words(markers: Sequence[str]) -> list[list[str]]:
    words = [re.sub(_WORD_BREAK, " ", marker).lower().split() for marker in markers]
    if isinstance(markers, str) or not all(words):
        raise ValueError("markers must be a list of texts that each have a letter")
    return words


def is_sensitive(name: Column, markers: Sequence[str] = MARKERS) -> Column:
    """Check whether consecutive words in a name match a marker, ignoring case.

    Words are sequences of ASCII letters, also split at camelCase boundaries.
    """
    phrases = "|".join(" ".join(words) for words in _marker_words(markers))
    return _words(name).rlike(f" (?:{phrases}) ") if markers else F.lit(False)


def may_contain_credential(text: Column, markers: Sequence[str] = MARKERS) -> Column:
    """Build a cheap prefilter that matches any text containing a sensitive name or a URL."""
    marker_conditions = (
        reduce(operator.and_, (text.rlike(f"(?i){word}") for word in words))
        for words in _marker_words(markers)
    )
    return reduce(operator.or_, marker_conditions, text.contains("://"))


def may_name_credential(name: Column) -> Column:
    """Check whether a variable name could refer to a username, password, token or key."""
    keyword_pattern = f" (?:{'|'.join(_CREDENTIAL_WORDS)})s? "
    suffix_pattern = rf"(?<!{'|'.join(f' {word}' for word in _NON_SECRET_QUALIFIERS)}) (?:keys?|community) \z"
    return _words(name).rlike(f"{keyword_pattern}|{suffix_pattern}")


def url_password(text: Column) -> Column:
    """Extract PASSWORD from the first, shortest ``://USER:PASSWORD@`` match, or '' if none."""
    return F.regexp_extract(text, _URL_PASSWORD, 1)


def has_url_login(text: Column) -> Column:
    """Check whether the text contains a URL with a username, a password or both."""
    return text.rlike(_URL_LOGIN)


def make_keyed_hasher() -> Callable[[Column], Column]:
    """Create a hasher with a random key never stored in a table. Digests reveal only equality."""
    key = F.lit(os.urandom(16).hex())
    return lambda text: F.unhex(F.sha2(F.concat(key, text), 256))
