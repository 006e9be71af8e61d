"""Encrypt and decrypt values in the format ``<key version>#<Base64 of a random IV and the AES-128 ciphertext>``."""

from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    aes_encrypt,
    base64,
    concat,
    endswith,
    instr,
    lit,
    octet_length,
    regexp_substr,
    replace,
    rlike,
    sha1,
    substr,
    substring,
    try_aes_decrypt,
    try_validate_utf8,
    unbase64,
    unhex,
    when,
)

# Java matches explicitly listed characters with a bit set, which is more than twice as fast as three ranges.
_ENCRYPTED_VALUE_PATTERN = rf"\A[0-9]++#[{ascii_letters}{digits}+/]+={{0,2}}\z"


@dataclass(frozen=True)
class Cipher:
    """An AES mode and its payload size constraints."""

    mode: str
    min_bytes: int
    block_bytes: int


# Existing consumers expect CBC with PKCS#5 padding. It doesn't detect tampering; prefer GCM for new data.
CBC = Cipher("CBC", min_bytes=32, block_bytes=16)
GCM = Cipher("GCM", min_bytes=28, block_bytes=1)


def derive_aes_key(key_text: Column) -> Column:
    """Derive an AES key from the first 16 bytes of the SHA-1 digest of ``key_text``."""
    return unhex(substring(sha1(key_text), 1, 32))


def seal(plaintext: Column, version: int, key: Column, cipher: Cipher = CBC) -> Column:
    """Encrypt text with a new random IV. Nulls are preserved."""
    payload = base64(aes_encrypt(plaintext, key, lit(cipher.mode)))
    return concat(lit(f"{version}#"), replace(payload, lit("\r\n")))


def sealed_version(sealed: Column) -> Column:
    """Extract the key version. Return null unless the value is 1 to 18 digits, '#' and at least one more character."""
    return regexp_substr(
        substring(sealed, 1, 20), lit(r"(?s)\A[0-9]{1,18}(?=#.)")
    ).cast("bigint")


def extract_encrypted_payload(sealed: Column) -> Column:
    """Decode the payload after the version prefix. Return null unless it is standard Base64 (padding optional)."""
    separator_pos = instr(sealed, "#")
    remainder = (octet_length(sealed) - separator_pos) % 4
    has_valid_length = when(endswith(sealed, lit("=")), remainder == 0).otherwise(
        remainder != 1
    )
    return when(
        has_valid_length & rlike(sealed, lit(_ENCRYPTED_VALUE_PATTERN)),
        unbase64(substr(sealed, separator_pos + 1)),
    )


def decrypt_payload(payload: Column, key: Column, cipher: Cipher = CBC) -> Column:
    """Decrypt a payload to text. Return null if the size, padding, authentication tag or UTF-8 is invalid."""
    size = octet_length(payload)
    plaintext = try_aes_decrypt(payload, key, lit(cipher.mode))
    has_valid_size = (size >= cipher.min_bytes) & (size % cipher.block_bytes == 0)
    return when(has_valid_size, try_validate_utf8(plaintext.cast("string")))
