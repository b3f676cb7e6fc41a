"""Saving intermediate results and finding connected components, as the corpus operators use them."""

from __future__ import annotations

from claimsift.operators.components import components
from claimsift.sources.storage import saved

__all__ = ["components", "saved"]
