"""Tests for the text corpus operators. All texts, pages and chats are synthetic."""
