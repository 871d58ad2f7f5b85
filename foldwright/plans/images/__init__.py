"""Jobs for images stored as array columns: handwritten digits and satellite radar scenes."""

__all__ = []
