"""Detect licence notices and SPDX identifier tags, and classify their restriction level."""
