"""DataFrame transformations that contain all business logic and are independent of table storage."""
