"""Plain-Python reference implementations used to check the Spark jobs."""

import math
import re

HAN_RUN = re.compile("[一-龥]+")
ASCII_RUN = re.compile("[A-Za-z0-9]+")


def english_tokens(text):
    return [t.lower() for t in ASCII_RUN.findall(text or "")]


def murmur3_spark(data: bytes, seed: int = 42) -> int:
    """Brute-force Murmur3 x86 32-bit with trailing bytes taken one by one, sign-extended."""

    def mix_k(k):
        k = (k * 0xCC9E2D51) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        return (k * 0x1B873593) & 0xFFFFFFFF

    def mix_h(h, k):
        h ^= mix_k(k)
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        return (h * 5 + 0xE6546B64) & 0xFFFFFFFF

    h = seed
    whole = len(data) // 4 * 4
    for i in range(0, whole, 4):
        h = mix_h(h, int.from_bytes(data[i : i + 4], "little"))
    for b in data[whole:]:
        h = mix_h(h, (b - 256 if b > 127 else b) & 0xFFFFFFFF)
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h



def brute_segment(text, lexicon, mode):
    """Reference cut of one text: list of (start, word)."""
    out = []
    for m in HAN_RUN.finditer(text or ""):
        run, base = m.group(0), m.start()
        n = len(run)

        def lens_at(i):
            return [ln for ln in range(1, min(7, n - i) + 1) if run[i : i + ln] in lexicon]

        if mode == "fine":
            occ = [(i, ln) for i in range(n) for ln in lens_at(i)]
            covered = {p for i, ln in occ for p in range(i, i + ln)}
            occ += [(i, 1) for i in range(n) if i not in covered]
            out += [(base + i, run[i : i + ln]) for i, ln in sorted(occ)]
            continue

        def lnf(p, ln):
            if ln != 1:
                return 0.0
            f = lexicon.get(run[p], 0)
            return math.log(f) if f > 0 else 0.0

        def words(i):
            return sorted(set(lens_at(i)) | {1})

        def choose(i):
            if mode == "smart":
                ls = lens_at(i)
                return max(ls) if ls else 1
            best = None
            for l1 in words(i):
                chunks = []
                j = i + l1
                if j >= n:
                    chunks.append([l1])
                else:
                    for l2 in words(j):
                        k = j + l2
                        if k >= n:
                            chunks.append([l1, l2])
                        else:
                            chunks += [[l1, l2, l3] for l3 in words(k)]
                for c in chunks:
                    starts = [i, i + c[0], i + c[0] + (c[1] if len(c) > 1 else 0)]
                    key = (sum(c), -len(c), -sum(x * x for x in c), sum(lnf(s, x) for s, x in zip(starts, c)), c[0])
                    if best is None or key > best:
                        best = key
            return best[-1]

        i = 0
        while i < n:
            ln = choose(i)
            out.append((base + i, run[i : i + ln]))
            i += ln
    return out


