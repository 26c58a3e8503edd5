"""Colour-space conversions as column expressions (sRGB, CIELAB with D65 white, HSV)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# sRGB (linear) to XYZ, rows X, Y, Z.
RGB_TO_XYZ = [
    [0.412453, 0.357580, 0.180423],
    [0.212671, 0.715160, 0.072169],
    [0.019334, 0.119193, 0.950227],
]
# Reference white D65 (2 degree observer).
WHITE_D65 = [0.95047, 1.0, 1.08883]
XYZ_TO_RGB = np.linalg.inv(np.asarray(RGB_TO_XYZ)).tolist()

_LAB_EPS = 0.008856
_LAB_KAPPA = 7.787
_LAB_OFFSET = 16.0 / 116.0


def _linearise(c: Column) -> Column:
    return F.when(c <= 0.04045, c / 12.92).otherwise(F.pow((c + 0.055) / 1.055, 2.4))


def _f(t: Column) -> Column:
    return F.when(t > _LAB_EPS, F.cbrt(t)).otherwise(_LAB_KAPPA * t + _LAB_OFFSET)


def _f_inverse(t: Column) -> Column:
    return F.when(t > float(np.cbrt(_LAB_EPS)), F.pow(t, 3)).otherwise((t - _LAB_OFFSET) / _LAB_KAPPA)


def rgb_to_lab(r, g, b) -> tuple[Column, Column, Column]:
    """CIELAB (L, a, b) of 8-bit sRGB channels."""
    lin = [_linearise(F.col(c).cast("double") / 255.0 if isinstance(c, str) else c / 255.0) for c in (r, g, b)]
    xyz = [sum((row[i] * lin[i] for i in range(3)), F.lit(0.0)) / WHITE_D65[j] for j, row in enumerate(RGB_TO_XYZ)]
    fx, fy, fz = (_f(v) for v in xyz)
    return 116.0 * fy - 16.0, 500.0 * (fx - fy), 200.0 * (fy - fz)


def lab_to_rgb_clipped(lum, a, b) -> tuple[Column, Column, Column]:
    """sRGB channels in [0, 1] of a CIELAB colour, by inverting :func:`rgb_to_lab` and clipping."""
    L = F.col(lum) if isinstance(lum, str) else lum
    A = F.col(a) if isinstance(a, str) else a
    B = F.col(b) if isinstance(b, str) else b
    fy = (L + 16.0) / 116.0
    fx = fy + A / 500.0
    fz = fy - B / 200.0
    xyz = [_f_inverse(fx) * WHITE_D65[0], _f_inverse(fy) * WHITE_D65[1], _f_inverse(fz) * WHITE_D65[2]]
    out = []
    for row in XYZ_TO_RGB:
        lin = sum((row[i] * xyz[i] for i in range(3)), F.lit(0.0))
        srgb = F.when(lin <= 0.0031308, 12.92 * lin).otherwise(1.055 * F.pow(lin, 1.0 / 2.4) - 0.055)
        out.append(F.least(F.greatest(srgb, F.lit(0.0)), F.lit(1.0)))
    return out[0], out[1], out[2]


def rgb_to_hsv(r, g, b) -> tuple[Column, Column, Column]:
    """Hue, saturation and value in [0, 1] of 8-bit channels; hue 0 for greys.

    When channels tie for the maximum, blue takes precedence over green and
    green over red.
    """
    rr, gg, bb = (F.col(c).cast("double") / 255.0 for c in (r, g, b))
    v = F.greatest(rr, gg, bb)
    m = F.least(rr, gg, bb)
    d = v - m
    sat = F.when(v == 0, F.lit(0.0)).otherwise(d / v)
    h = (
        F.when(d == 0, F.lit(0.0))
        .when(bb == v, 4.0 + (rr - gg) / d)
        .when(gg == v, 2.0 + (bb - rr) / d)
        .otherwise((gg - bb) / d)
    )
    hue = F.when(d == 0, F.lit(0.0)).otherwise(F.pmod(h / 6.0, F.lit(1.0)))
    return hue, sat, v


# Display colour (R, G, B in 0-255) of each colour name: what a grid cell is
# painted with when the name is predicted there.
NAME_RGB = {
    "red": (255, 0, 0),
    "orange": (255, 112, 0),
    "yellow": (255, 255, 0),
    "green": (0, 231, 0),
    "blue": (0, 0, 255),
    "purple": (185, 0, 185),
    "brown": (117, 60, 0),
    "pink": (255, 184, 184),
    "black": (0, 0, 0),
    "grey": (150, 150, 150),
    "white": (255, 255, 255),
}


def name_to_rgb(name: Column | str) -> tuple[Column, Column, Column]:
    """Display R, G and B (0-255) of a colour-name column; null for a null or unknown name."""
    name = F.col(name) if isinstance(name, str) else name
    table = F.create_map(
        *[x for label, rgb in NAME_RGB.items() for x in (F.lit(label), F.array(*[F.lit(v) for v in rgb]))]
    )
    rgb = F.try_element_at(table, name)
    return rgb[0], rgb[1], rgb[2]
