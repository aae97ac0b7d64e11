"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import base64
import calendar
import hashlib
import math
import re
import time
from collections import defaultdict
from contextlib import suppress

_ATTRIBUTE_NAMES = {
    "550403": "CN",
    "550406": "C",
    "55040a": "O",
    "55040b": "OU",
    "0992268993f22c640119": "DC",
}


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def jaro_winkler(a: str, b: str) -> int:
    window = max(max(len(a), len(b)) // 2 - 1, 0)
    matches = []
    for i, char in enumerate(a):
        matches += [
            j
            for j in range(len(b))
            if b[j] == char and abs(i - j) <= window and j not in matches
        ][:1]
    if not matches:
        return 0
    transpositions = sum(b[j] != b[k] for j, k in zip(matches, sorted(matches))) // 2
    jaro = (
        len(matches) / len(a)
        + len(matches) / len(b)
        + 1
        - transpositions / len(matches)
    ) / 3
    prefix_len = max(n for n in range(min(4, len(a), len(b)) + 1) if a[:n] == b[:n])
    return math.floor(
        100 * (jaro + (jaro > 0.7 + 1e-9) * prefix_len * 0.1 * (1 - jaro)) + 1e-9
    )


def nearest_seeds(edges, seeds) -> dict[str, tuple[int, str]]:
    """Map each reachable node to (distance, nearest seed) by relaxation; the min seed wins ties."""
    best = {seed: (0, seed) for seed in seeds}
    improved = True
    while improved:
        improved = False
        for src, dst in edges:
            if src in best:
                candidate = (best[src][0] + 1, best[src][1])
                if dst not in best or candidate < best[dst]:
                    best[dst], improved = candidate, True
    return best


def components(nodes, edges) -> dict[str, str]:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def read_entry(row: dict) -> dict:
    """Parse a log entry, adding the fields of each collector stage passed and a ``stages`` count."""
    result = {**row, "stages": 1}
    try:
        leaf = _decode_base64(row["leaf_input"])
        ts_ms = int.from_bytes(leaf[2:10])
        entry_type = leaf[10] * 256 + leaf[11]
        payload = _decode_base64(row["extra_data"]) if entry_type else leaf[12:]
        size = int.from_bytes(payload[:3])
        assert 0 < size <= len(payload) - 3 and ts_ms < 2**63
        der = payload[3 : 3 + size]
        sha256 = hashlib.sha256(der).hexdigest()
        result.update(
            stages=2,
            ts_ms=ts_ms,
            seen=ts_ms / 1000,
            entry_type=entry_type,
            sha256=sha256,
        )
        result.update(_parse_certificate(der), stages=3)
        names = {*(result["san_dns"] or []), result["subject_cn"] or ""}
        result["all_domains"] = sorted(name for name in names if "." in name)
        result["stages"] += bool(result["all_domains"])
    except (AssertionError, IndexError, TypeError, ValueError):
        pass
    return result


def subtrees(entries: list[dict]) -> list[dict]:
    """Return the maximal complete Merkle subtrees, computing each root hash recursively."""
    leaves = {}
    for row in entries:
        with suppress(ValueError, TypeError):
            leaves[row["log_url"], row["entry_index"]] = _decode_base64(
                row["leaf_input"]
            )

    def compute_root_hash(url, start, size):
        if size == 1:
            return hashlib.sha256(b"\0" + leaves[url, start]).digest()
        child_hashes = (
            compute_root_hash(url, start + offset, size // 2)
            for offset in (0, size // 2)
        )
        return hashlib.sha256(b"".join([b"\1", *child_hashes])).digest()

    def is_complete(url, start, size):
        return start % size == 0 and all(
            (url, start + n) in leaves for n in range(size)
        )

    results, next_position = [], ("", 0)
    for url, start in sorted(leaves):
        if (url, start) >= next_position:
            size = 1
            while is_complete(url, start, 2 * size):
                size *= 2
            subtree = {"log_url": url, "start_index": start, "entries": size}
            results.append(
                {**subtree, "tree_hash": compute_root_hash(url, start, size).hex()}
            )
            next_position = url, start + size
    return results


def _decode_base64(text: str) -> bytes:
    return base64.b64decode(re.sub("[^A-Za-z0-9+/=]", "", text), validate=True)


def _parse_der(data: bytes) -> list:
    nodes = []
    while data:
        length_octets = data[1] - 128 if data[1] > 127 else 0
        size = int.from_bytes(data[2 : 2 + length_octets]) if length_octets else data[1]
        tag = data[0]
        content = data[2 + length_octets :][:size]
        data = data[2 + length_octets + size :]
        assert len(content) == size
        nodes.append((tag, _parse_der(content) if tag & 0x20 else content))
    return nodes


def _parse_certificate(der: bytes) -> dict:
    [(_, [(_, tbs_cert), _, _])] = _parse_der(der)
    serial, _, issuer, validity, subject, _ = (
        value for tag, value in tbs_cert if tag < 0x80
    )
    issuer, subject = (
        [
            (
                _ATTRIBUTE_NAMES[oid.hex()],
                text.decode("utf-16-be" if tag == 0x1E else "utf-8"),
            )
            for _, [(_, [(_, oid), (tag, text)])] in name
        ]
        for name in (issuer, subject)
    )
    issuer_dn = ",".join(
        key + "=" + re.sub(r'([,+"\\<>;]|^[# ]| $)', r"\\\1", text)
        for key, text in issuer[::-1]
    )
    extensions = dict(tbs_cert).get(0xA3, [(0, [])])[0][1]
    san_der = {parts[0][1].hex(): parts[-1][1] for _, parts in extensions}.get("551d11")
    times = [text.decode() for _, text in validity]
    times = [
        text if len(text) == 15 else ("20" if text < "50" else "19") + text
        for text in times
    ]
    not_before, not_after = (
        calendar.timegm(time.strptime(text, "%Y%m%d%H%M%SZ")) for text in times
    )
    return {
        "serial": serial.hex(),
        "issuer": dict(issuer[::-1]).get("O", issuer_dn),
        "subject_cn": dict(subject[::-1]).get("CN"),
        "san_dns": san_der
        and [v.decode() for tag, v in _parse_der(san_der)[0][1] if tag == 0x82],
        "not_before": not_before,
        "not_after": not_after,
    }
