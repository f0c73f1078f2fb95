"""Readers and writers: table folders, raw intake lines, saved results, exports."""
