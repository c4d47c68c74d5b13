"""Customer email notifications: triggers, recipient resolution, rendering and delivery tracking."""
