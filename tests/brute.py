"""Plain-Python versions of the core computations, used as independent checks.

They follow the documented rules line by line on small tables read with pyarrow, with
no Spark involved, so agreement with the Spark jobs is evidence for both.
"""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq

R = 6378137.0


def hav(lon1, lat1, lon2, lat2, digits=4):
    if None in (lon1, lat1, lon2, lat2):
        return None
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(lon2 - lon1) / 2) ** 2
    h = min(h, 1.0)
    d = 2 * R * math.asin(math.sqrt(h))
    return d if digits is None else math.floor(d * 10 ** digits + 0.5) / 10 ** digits


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _num(s):
    try:
        v = float(s)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(v) else v


def parse_line(raw):
    if raw is None:
        return None, "blank"
    s = re.sub(r"\s+$", "", raw)
    if s == "":
        return None, "blank"
    f = s.split("->")
    if len(f) < 3:
        return None, "missing field"
    if not re.fullmatch(r"[0-9]+", f[0]):
        return None, "bad id"
    if len(f) > 3:
        return None, "bad link"
    toks = f[2].split(" ")
    if len(toks) < 2:
        return None, "bad link"
    links = []
    for t in toks:
        p = t.split(":")
        if len(p) != 2 or not re.fullmatch(r"[0-9]+", p[0]):
            return None, "bad link"
        vs = p[1].split(";")
        if len(vs) < 2:
            return None, "bad link"
        shape = []
        for v in vs:
            xy = v.split(",")
            if len(xy) != 2 or _num(xy[0]) is None or _num(xy[1]) is None:
                return None, "bad link"
            shape.append((float(xy[0]), float(xy[1])))
        links.append((int(p[0]), shape))
    return (int(f[0]), f[1], links), None


def movements(folder):
    out = {}
    for r in rows(folder, "crossing_lines"):
        parsed, why = parse_line(r["line"])
        if why:
            continue
        iid, _, links = parsed
        a, b = links[0], links[-1]
        key = (iid, a[0], b[0])
        val = (a[1][-1][0], a[1][-1][1], b[1][0][0], b[1][0][1])
        out[key] = min(out.get(key, val), val)
    return out


def decode(matgps):
    """[(link_id, [fix dict]) ...] first value per key wins; None when invalid."""
    if matgps is None:
        return None
    try:
        pairs = json.loads(matgps, object_pairs_hook=lambda kv: kv)
    except ValueError:
        return None
    if not isinstance(pairs, list):
        return None
    out, seen = [], set()
    for k, v in pairs:
        try:
            lid = int(k.strip())
        except ValueError:
            continue
        if lid in seen:
            continue
        seen.add(lid)
        if isinstance(v, str):
            try:
                v = json.loads(v, object_pairs_hook=dict)
            except ValueError:
                v = None
        if isinstance(v, list):
            v = dict(v)
        fixes = None
        if isinstance(v, dict) and isinstance(v.get("lonlat"), list):
            fixes = []
            for f in v["lonlat"]:
                f = dict(f) if isinstance(f, list) else (f or {})

                def num(x, integral=False):
                    val = f.get(x)
                    if val is None or isinstance(val, (dict, list, bool)):
                        return None
                    if integral:
                        try:
                            return int(str(val).strip())
                        except ValueError:
                            return None
                    return _num(str(val).strip()) if str(val).strip().lower() not in ("nan",) else float("nan")

                fixes.append(dict(lon=num("lon"), lat=num("lat"), dev_ts=num("DEVtimestamp", True),
                                  gps_ts=num("GPStimestamp", True), speed=num("speed")))
        out.append((lid, fixes))
    return out


def offsets(links, start, s, max_hops=16):
    """All (path, link_id, lon, lat, reached) rows of the network walk from one link."""
    by_from, by_to, L = {}, {}, {}
    for r in links:
        L[r["link_id"]] = r
        by_from.setdefault(r["from_node"], []).append(r)
        by_to.setdefault(r["to_node"], []).append(r)
    down = s > 0
    res = []

    def pts(r):
        p = [(v["lon"], v["lat"]) for v in r["shape"]]
        return p if down else p[::-1]

    def walk(link, path, visited, remaining):
        p = pts(link)
        acc = 0.0
        for i in range(1, len(p)):
            seg = hav(p[i - 1][0], p[i - 1][1], p[i][0], p[i][1], None)
            if acc + seg >= remaining:
                f = (remaining - acc) / seg if seg > 0 else 0.0
                res.append((path, link["link_id"], p[i - 1][0] + f * (p[i][0] - p[i - 1][0]),
                            p[i - 1][1] + f * (p[i][1] - p[i - 1][1]), True))
                return
            acc += seg
        remaining -= acc
        node = link["to_node"] if down else link["from_node"]
        if len(path) >= max_hops:
            res.append((path, link["link_id"], p[-1][0], p[-1][1], False))
            return
        nxt = [c for c in (by_from if down else by_to).get(node, [])
               if (c["to_node"] if down else c["from_node"]) not in visited]
        if not nxt:
            res.append((path, link["link_id"], p[-1][0], p[-1][1], False))
            return
        for c in nxt:
            far = c["to_node"] if down else c["from_node"]
            walk(c, path + [c["link_id"]], visited | {far}, remaining)

    r = L.get(start)
    if r is None:
        return res
    walk(r, [start], {r["from_node"], r["to_node"]}, abs(s))
    return res


def gate(links, link, s):
    cands = [x for x in offsets(links, link, s) if x[4]]
    if not cands:
        return None
    best = min(cands, key=lambda x: x[0])
    return best[2], best[3]


def passages(folder, gate_m=50.0, tol=5.0):
    moves = movements(folder)
    links = rows(folder, "road_links")
    gin = {k[1]: gate(links, k[1], -gate_m) for k in moves}
    gout = {k[2]: gate(links, k[2], gate_m) for k in moves}
    out = []
    for t in rows(folder, "trips"):
        legs = decode(t["matgps"])
        if not legs:
            continue
        d = dict(legs)
        for (iid, a, b), (alon, alat, blon, blat) in moves.items():
            if a not in d or b not in d:
                continue
            ef = (d[a] or [None])[-1]
            xf = (d[b] or [None])[0]
            g1, g2 = gin[a], gout[b]
            reason = None
            if ef is None or ef["lon"] is None or ef["lat"] is None:
                reason = "no entry fix"
            elif xf is None or xf["lon"] is None or xf["lat"] is None:
                reason = "no exit fix"
            elif ef["dev_ts"] is None:
                reason = "no entry time"
            elif xf["dev_ts"] is None:
                reason = "no exit time"
            elif g1 is None:
                reason = "no entry gate"
            elif g2 is None:
                reason = "no exit gate"
            cost = None
            if reason is None:
                times = []
                for fx, anc, g, entry in ((ef, (alon, alat), g1, True), (xf, (blon, blat), g2, False)):
                    dd = hav(anc[0], anc[1], fx["lon"], fx["lat"])
                    gg = hav(g[0], g[1], fx["lon"], fx["lat"])
                    sp = fx["speed"]
                    lag = gg / (sp / 3.6) if sp is not None and sp > 0 else None
                    tt = fx["dev_ts"]
                    if dd > gate_m + tol or dd < gate_m - tol:
                        if lag is None:
                            reason = "bad entry speed" if entry else "bad exit speed"
                            break
                        sign = 1 if (dd > gate_m + tol) == entry else -1
                        times.append(tt + sign * lag)
                    else:
                        times.append(float(tt))
                if reason is None:
                    cost = times[1] - times[0]
            gps = ef["gps_ts"] if ef else None
            hour = (gps % 86400) // 3600 if gps is not None else None
            out.append((t["trip_id"], iid, a, b, gps, hour, cost, reason))
    return out
