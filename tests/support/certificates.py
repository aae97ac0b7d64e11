"""Builders for synthetic certificates and log entries. Keys and signatures are dummy bytes."""

from base64 import b64encode

CN = "550403"
COUNTRY = "550406"
ORGANISATION = "55040a"
UNIT = "55040b"
UTF8 = 0x0C
PRINTABLE = 0x13
TELETEX = 0x14
IA5 = 0x16
BMP = 0x1E
_CODECS = {TELETEX: "latin-1", BMP: "utf-16-be"}


def der_element(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    octets = len(content).to_bytes(4).lstrip(b"\0")
    length = (
        bytes([len(content)])
        if len(content) < 0x80
        else bytes([0x80 + len(octets)]) + octets
    )
    return bytes([tag]) + length + content


def der_sequence(*parts: bytes) -> bytes:
    return der_element(0x30, *parts)


def der_attribute(oid: str, text: str, tag: int = UTF8) -> bytes:
    value = der_element(tag, text.encode(_CODECS.get(tag, "utf-8")))
    return der_sequence(der_element(0x06, bytes.fromhex(oid)), value)


def name(*parts: bytes) -> bytes:
    return der_sequence(*[der_element(0x31, part) for part in parts])


def build_san_extension(*general_names: str | bytes, oid: str = "551d11") -> bytes:
    """Build a SAN extension from DNS names (strings) and other name types (DER elements)."""
    encoded = [
        der_element(0x82, n.encode()) if isinstance(n, str) else n
        for n in general_names
    ]
    return der_sequence(
        der_element(0x06, bytes.fromhex(oid)), der_element(0x04, der_sequence(*encoded))
    )


def build_certificate(
    *hosts: str,
    serial: bytes = b"\x01",
    issuer: bytes = name(der_attribute(ORGANISATION, "Test CA")),
    subject: bytes = name(),
    validity: tuple[str, str] = ("250303000000Z", "20250601000000Z"),
    extensions: list[bytes] | None = None,
) -> bytes:
    """Build an X.509 v3 certificate, or a v1 certificate if there are no hosts or extensions."""
    extensions = [build_san_extension(*hosts)] if hosts else extensions
    algorithm = der_sequence(der_element(0x06, bytes.fromhex("2b6570")))
    times = [
        der_element(0x17 if len(time) == 13 else 0x18, time.encode())
        for time in validity
    ]
    tbs_cert = der_sequence(
        der_element(0xA0, der_element(0x02, b"\x02")) if extensions else b"",
        der_element(0x02, serial),
        algorithm,
        issuer,
        der_sequence(*times),
        subject,
        der_sequence(algorithm, der_element(0x03, bytes(33))),
        der_element(0xA3, der_sequence(*extensions)) if extensions else b"",
    )
    return der_sequence(tbs_cert, algorithm, der_element(0x03, bytes(65)))


def make_log_entry(
    log_url: str,
    index: int,
    der: bytes,
    entry_type: int = 0,
    ts_ms: int = 1_741_000_000_500,
) -> dict:
    """Build a ``log_entries`` row containing the given certificate."""
    header = bytes(2) + ts_ms.to_bytes(8) + entry_type.to_bytes(2)
    prefixed_der = len(der).to_bytes(3) + der
    leaf, extra_data = (
        (prefixed_der + bytes(2), bytes(3))
        if entry_type == 0
        else (bytes(40), prefixed_der + bytes(3))
    )
    return {
        "log_url": log_url,
        "entry_index": index,
        "log_name": f"name of {log_url}",
        "leaf_input": b64encode(header + leaf).decode(),
        "extra_data": b64encode(extra_data).decode(),
    }
