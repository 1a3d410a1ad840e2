"""Spatial predicates and measurements for line segments, built as SQL over scalar coordinate columns.

Scalar expressions support whole-stage code generation, unlike higher-order array functions. No distance
tolerance is applied: a point is on a segment only if the cross product is exactly zero.
"""

from typing import NamedTuple

from lotline.kernels.planar import CROSS_ERROR_BOUND


class Segment(NamedTuple):
    """A line segment whose endpoint coordinates are SQL expressions. Methods take and return SQL strings."""

    x1: str = "x1"
    y1: str = "y1"
    x2: str = "x2"
    y2: str = "y2"

    @classmethod
    def named(cls, prefix: str) -> "Segment":
        """Create a segment from the columns ``<prefix>x1`` to ``<prefix>y2``."""
        return cls(*[prefix + name for name in cls._fields])

    @property
    def dx(self) -> str:
        return f"({self.x2} - {self.x1})"

    @property
    def dy(self) -> str:
        return f"({self.y2} - {self.y1})"

    @property
    def ends(self) -> list[tuple[str, str]]:
        return [(self.x1, self.y1), (self.x2, self.y2)]

    @property
    def box(self) -> tuple[str, str, str, str]:
        xs = f"({self.x1}, {self.x2})"
        ys = f"({self.y1}, {self.y2})"
        return f"least{xs}", f"least{ys}", f"greatest{xs}", f"greatest{ys}"

    def cross(self, x: str, y: str) -> str:
        """Return the cross product: positive if the point is left of the directed line, negative if right, else 0."""
        return f"({self.dx} * ({y} - {self.y1}) - {self.dy} * ({x} - {self.x1}))"

    def sure_side(self, x: str, y: str) -> str:
        """Return the sign of ``cross``, or 0 if the value is within the floating-point error bound."""
        error = f"(abs({self.dx} * ({y} - {self.y1})) + abs({self.dy} * ({x} - {self.x1}))) * {CROSS_ERROR_BOUND}"
        return f"IF(abs{self.cross(x, y)} > {error}, signum{self.cross(x, y)}, 0d)"

    def box_meets(self, xmin: str, ymin: str, xmax: str, ymax: str) -> str:
        """Check whether the segment's bounding box intersects the given bounding box."""
        west, _, east, _ = self.box
        return f"({self.reaches(ymin, ymax)} AND {west} <= {xmax} AND {xmin} <= {east})"

    def reaches(self, ymin: str, ymax: str) -> str:
        """Check whether the segment's y range overlaps ``[ymin, ymax]``."""
        _, south, _, north = self.box
        return f"({south} <= {ymax} AND {ymin} <= {north})"

    def ends_at(self, x: str, y: str) -> str:
        """Check whether the point is an endpoint of the segment."""
        return f"({x} = {self.x1} AND {y} = {self.y1} OR {x} = {self.x2} AND {y} = {self.y2})"

    def holds(self, x: str, y: str, orientation: str | None = None) -> str:
        """Check whether the point is on the segment, including endpoints. ``orientation`` overrides ``cross``."""
        return (
            f"({self.box_meets(x, y, x, y)} AND {orientation or self.cross(x, y)} = 0)"
        )

    def crosses_ray(self, x: str, y: str, orientation: str | None = None) -> str:
        """Check whether the segment crosses a ray cast east from the point. The upper endpoint is excluded."""
        return f"(({self.y1} > {y}) != ({self.y2} > {y}) AND ({orientation or self.cross(x, y)} > 0) = ({self.y2} > {y}))"

    def meets(self, other: "Segment") -> str:
        """Check whether the segments intersect."""
        return f"({self.box_meets(*other.box)} AND {self._sides_of(other)} <= 0 AND {other._sides_of(self)} <= 0)"

    def crosses(self, other: "Segment") -> str:
        """Check whether the segments cross at a point interior to both."""
        return f"({self._sides_of(other)} < 0 AND {other._sides_of(self)} < 0)"

    def may_cross(self, other: "Segment") -> str:
        """Check for a possible interior crossing. False only if one can be ruled out despite rounding error."""
        shares_endpoint = [self.ends_at(x, y) for x, y in other.ends]
        same_side = [
            " * ".join(a.sure_side(x, y) for x, y in b.ends) + " > 0"
            for a, b in ((self, other), (other, self))
        ]
        return f"(NOT ({' OR '.join(shares_endpoint + same_side)}))"

    def distance_to(self, x: str, y: str) -> str:
        """Return the shortest planar distance from the point to the segment."""
        px = f"({x} - {self.x1})"
        py = f"({y} - {self.y1})"
        dx = self.dx
        dy = self.dy
        fraction = f"least(greatest(try_divide({px} * {dx} + {py} * {dy}, pow({dx}, 2) + pow({dy}, 2)), 0d), 1d)"
        return (
            f"sqrt(pow({px} - {fraction} * {dx}, 2) + pow({py} - {fraction} * {dy}, 2))"
        )

    def _sides_of(self, other: "Segment") -> str:
        return " * ".join(f"signum{self.cross(x, y)}" for x, y in other.ends)
