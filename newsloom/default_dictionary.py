"""Default category dictionary, used when a job is not given one."""

# Space news categories and their keywords. Category order breaks ties.
SPACE_NEWS = {
    "science": [
        "NASA",
        "astronomy",
        "telescope",
        "research",
        "space exploration",
        "planets",
        "galaxy",
        "physicists",
        "theory",
        "study",
        "astrophysicist",
        "space laboratory",
    ],
    "missions": [
        "launch",
        "rocket",
        "mission",
        "crew",
        "space station",
        "rovers",
        "moon",
        "mars",
        "jupiter",
        "satellites",
        "orbiter",
        "lunar exploration",
        "space travel",
    ],
    "technology": [
        "technology",
        "innovation",
        "reusable rockets",
        "artificial intelligence",
        "automation",
        "sensors",
        "navigation",
        "space systems",
        "advanced materials",
    ],
    "politics": [
        "government",
        "regulation",
        "space policy",
        "funding",
        "legislation",
        "congress",
        "alliances",
        "international agreements",
        "space competition",
        "space industry",
        "corporations",
    ],
    "commercial": [
        "company",
        "SpaceX",
        "Blue Origin",
        "private",
        "commercial launches",
        "private industry",
        "private rocket",
        "investors",
        "business development",
        "space market",
    ],
    "security": [
        "defense",
        "military satellites",
        "national security",
        "cybersecurity",
        "military technology",
        "space warfare",
        "orbital surveillance",
        "space systems",
        "weapon systems",
    ],
    "astronomy": [
        "star",
        "galaxy",
        "telescope",
        "observation",
        "exoplanets",
        "stellar clusters",
        "black holes",
        "nebula",
        "radio telescope",
        "spectroscopy",
        "search for life",
    ],
    "climate and environment": [
        "climate change",
        "space weather",
        "weather satellites",
        "earth observation",
        "thermal waters",
        "global temperature",
        "solar cycle",
        "space climate",
        "solar energy",
    ],
    "mars exploration": [
        "Mars",
        "rovers",
        "landing",
        "explorer",
        "martian surface",
        "water on Mars",
        "Martian atmosphere",
        "mission to Mars",
        "Curiosity",
        "Perseverance",
    ],
    "astronautics": [
        "astronaut",
        "International Space Station",
        "spacelab",
        "crewed mission",
        "life support system",
        "space module",
        "microgravity experiments",
    ],
    "space future": [
        "colonization",
        "terraforming",
        "space life",
        "lunar station",
        "nuclear rockets",
        "interplanetary exploration",
        "space transportation",
        "advanced propulsion systems",
    ],
}
