"""Tests for the corpus operators. All texts, chats and personal data in them are synthetic."""
