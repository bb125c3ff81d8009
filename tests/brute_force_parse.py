"""Plain-Python statements of the parsing rules, used as brute-force checks."""

import re

TRIM = "".join(chr(i) for i in range(0x21))
INT_MAX = 2147483647


def fields(line):
    if line is None:
        return None
    if line == "":
        return [""]
    stripped = line.rstrip(",")
    if stripped == "":
        return []
    return stripped.split(",")


def bucket(seconds):
    for label, (lo, hi) in enumerate([(0, 600), (600, 1200), (1200, 1800), (1800, 2400)]):
        if lo <= seconds <= hi:
            return label
    return 5


def parse_entry(line):
    """(video_type, dur_s, dur_type) for a valid ranking line, else None."""
    f = fields(line)
    if f is None or len(f) < 2:
        return None
    video_type, dur_text = f[-2].strip(TRIM), f[-1].strip(TRIM)
    if not re.fullmatch(r"[0-9]+", dur_text):
        return None
    seconds = min(int(dur_text), INT_MAX)
    return video_type, seconds, bucket(seconds)


def decode(raw):
    return None if raw is None else bytes(raw).decode("utf-8", "replace")
