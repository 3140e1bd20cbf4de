"""A row-at-a-time model of the catalog upload, written straight from its rules.

It is the slow, obvious version that the set-based upload is tested against on small feeds.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from bobbin.operators import catalog_merge as merge
from bobbin.operators.catalog import CATALOG_COLUMNS, MakerProfile

# Unicode White_Space characters.
WS = "".join(map(chr, [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                       0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def strip(s):
    return s.strip(WS)


def token(s):
    if s is None:
        return None
    t = strip(s)
    return t if t and t.lower() != "nan" else None


def filled(s):
    return s is not None and strip(s) != ""


def amount(s, p, sc):
    if s is None:
        return Decimal(0).quantize(Decimal(1).scaleb(-sc))
    t = strip(re.sub("[%,₹]", "", s))
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return Decimal(0).quantize(Decimal(1).scaleb(-sc))
    try:
        v = Decimal(t).quantize(Decimal(1).scaleb(-sc), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal(0).quantize(Decimal(1).scaleb(-sc))
    if abs(v) >= Decimal(10) ** (p - sc):
        return Decimal(0).quantize(Decimal(1).scaleb(-sc))
    return v


def count(s):
    if s is None:
        return 0
    t = strip(s.replace(",", "").split(".")[0])
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return 0
    v = int(t)
    return v if -(2 ** 63) <= v < 2 ** 63 else 0


def sizes_of(v):
    parts = [strip(p) for p in (v or "").split(",")]
    parts = [p for p in parts if p]
    return parts or ["Free"]


def _exists(docs, x):
    return any(d["sku"] == x for d in docs)


def upload(catalog: list[dict], feed: list[dict], as_of, maker: MakerProfile = MakerProfile()):
    docs = [dict(d) for d in catalog]
    sheet, reserved = None, set()
    outcomes = []
    for r in sorted(feed, key=lambda r: (r["feed_file"], r["row_no"])):
        a = strip(r["action"] or "").lower()
        cls = a if a in ("delete", "update") else "insert"
        sku = token(r["sku_code"])
        key = (r["feed_file"], r["row_no"])
        if r["feed_file"] != sheet:
            sheet, reserved = r["feed_file"], set()
        if cls == "delete":
            if sku is not None and _exists(docs, sku):
                docs = [d for d in docs if d["sku"] != sku]
                outcomes.append((*key, None, "deleted", None, sku))
            else:
                outcomes.append((*key, None, "error", merge.ERR_DELETE, sku))
            continue
        if cls == "update":
            if sku is not None and _exists(docs, sku):
                for d in docs:
                    if d["sku"] == sku:
                        for f in ["product_name", "image_link_1", "variation", "color", "fabric", "hsn"]:
                            if filled(r[f]):
                                d[f] = r[f]
                        for f, (p, sc) in {"mrp": (14, 2), "selling_price": (14, 2), "gst_rate": (5, 2)}.items():
                            if filled(r[f]):
                                d[f] = amount(r[f], p, sc)
                        if filled(r["stock"]):
                            d["stock"] = count(r["stock"])
                        d["last_updated"] = as_of
                outcomes.append((*key, None, "updated", None, sku))
            else:
                outcomes.append((*key, None, "error", merge.ERR_UPDATE, sku))
            continue
        if sku is not None and _exists(docs, sku):
            outcomes.append((*key, None, "error", merge.ERR_DUPLICATE, sku))
            continue
        if token(r["image_link_1"]) is None:
            outcomes.append((*key, None, "error", merge.ERR_IMAGE, "New"))
            continue
        outcomes.append((*key, None, "accepted", None, sku))
        g = token(r["group_id"])
        if g is not None:
            group, sort_index = g, 0
        else:
            n = 101
            while n in reserved or any(d["sort_index"] == n for d in docs):
                n += 1
            reserved.add(n)
            group, sort_index = f"DRC{n}", n
        sizes = sizes_of(r["variation"])
        for pos, size in enumerate(sizes, start=1):
            if sku is not None:
                vsku = sku if len(sizes) == 1 else f"{sku}-{size}"
            else:
                vsku = f"{group}-{size}"
            if _exists(docs, vsku):
                outcomes.append((*key, pos, "error", merge.ERR_COLLISION, vsku))
                continue
            def t(c, default=None, r=r):
                return r[c] if filled(r[c]) else default
            docs.append({
                "sku": vsku, "group_id": group, "sort_index": sort_index,
                "product_name": t("product_name"), "image_link_1": t("image_link_1"),
                "image_link_2": t("image_link_2"), "image_link_3": t("image_link_3"),
                "image_link_4": t("image_link_4"), "color": t("color"), "variation": size,
                "gst_rate": amount(r["gst_rate"], 5, 2), "hsn": t("hsn"),
                "product_weight": t("product_weight"), "fabric": t("fabric"),
                "category": t("categories", maker.category), "ideal_for": t("ideal_for"),
                "kids_weight": t("kids_weight"), "brand_name": t("brand_name", maker.brand_name),
                "description": t("product_description"), "length": t("length"),
                "fit_type": t("fit_type"), "neck_type": t("neck_type"), "occasion": t("occasion"),
                "pattern": t("pattern"), "sleeve_length": t("sleeve_length"),
                "pack_of": t("pack_of", maker.pack_of), "mrp": amount(r["mrp"], 14, 2),
                "selling_price": amount(r["selling_price"], 14, 2), "stock": count(r["stock"]),
                "country_origin": maker.country_origin, "manufacturer_name": maker.manufacturer_name,
                "manufacturer_address": maker.manufacturer_address,
                "manufacturer_pincode": maker.manufacturer_pincode, "last_updated": as_of,
            })
            outcomes.append((*key, pos, "inserted", None, vsku))
    return [tuple(d[c] for c in CATALOG_COLUMNS) for d in docs], outcomes
