"""E-commerce clickstream analytics: traffic, sessions, funnels, sequence patterns and retention."""
