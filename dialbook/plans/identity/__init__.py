"""Customer identity resolution by clustering the phones and national IDs linked in lead lists."""
