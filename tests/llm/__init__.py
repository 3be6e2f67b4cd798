"""Tests for the corpus operators. All texts, URLs, chats and archives are synthetic."""
