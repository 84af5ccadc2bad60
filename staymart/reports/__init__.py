"""Business reports over the reservation fact table and its dimensions."""
