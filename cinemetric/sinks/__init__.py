"""Sinks: the saved text layouts of the genre and tag results, sample output in
the input's own format, and overwrite that touches only a result's own folder."""
