"""Lazy DataFrame-to-DataFrame operators over a :class:`matchframe.Tables` bundle."""
