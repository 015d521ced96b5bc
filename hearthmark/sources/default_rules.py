"""Default blocklists and value mappings for jobs that run without a rule table."""

NO_INFORMATION = "Bilgi yok"

# Raw values that cause a listing to be rejected, by column.
BLOCKED_VALUES = {
    "heating": (NO_INFORMATION, "Group 3\n      Daha Fazla Filtre Göster"),
    "property_type": (NO_INFORMATION, "Villa"),
    "bathroom_count": ("5", "6", "6+", "8", "9", "10", "11", "12"),
    "gross_area": (NO_INFORMATION,),
    "floor_number": (
        "Villa Tipi",
        "Teras Katı",
        "Müstakil",
        "Çatı Dubleks",
        "Bahçe Dublex",
        "Villa Katı",
    ),
    "total_floors": (NO_INFORMATION,),
    "building_age": (NO_INFORMATION, "5-10", "11-15", "16-20"),
    "room_count": (NO_INFORMATION, "Stüdyo"),
    "house_location": (NO_INFORMATION,),
    "house_price": (NO_INFORMATION,),
    "deed_status": (NO_INFORMATION, "Arsa", "Bilinmiyor", "Kooperatiften Tapu"),
    "credit_eligible": (NO_INFORMATION, "Belirtilmemiş", "Bilinmiyor"),
}

# Canonical values and the raw variants that are normalized to them, by column.
SPELLING_VARIANTS = {
    "heating": {
        "Kombi": (
            "Kombi",
            "Kombi (Doğalgaz)",
            "Kombi Doğalgaz",
            "Kombi Fueloil",
            "Var",
        ),
        "Merkezi": (
            "Merkezi",
            "Merkezi (Pay Ölçer)",
            "Merkezi (Pay Öl...",
            "Merkezi Doğalgaz",
            "Merkezi Fueloil",
            "Merkezi Kömür",
            "Fancoil Ünitesi",
            "Güneş Enerjisi",
        ),
        "Kat Kaloriferi": ("Kat Kaloriferi", "Doğalgaz Sobası", "Doğalgaz Sobalı"),
        "Yerden Isıtma": ("Yerden Isıtma",),
        "Isıtma Yok": (
            "Isıtma Yok",
            "Soba",
            "Sobalı",
            "Yok",
            "Klima",
            "Klimalı",
            "Belirtilmemiş",
            "Elektrikli Radyatör",
        ),
    },
    "property_type": {"Satılık Daire": ("Daire",)},
    "bathroom_count": {"0": (NO_INFORMATION, "Yok")},
    "floor_number": {
        "-3": ("Giriş Altı Kot 3", "Kot 3 (-3).Kat"),
        "-2": ("Kot 2 (-2).Kat",),
        "-1": ("Giriş Altı Kot 1", "Bodrum", "Bodrum Kat"),
        "0": ("Zemin", "Zemin Kat", "Giriş Katı", "Bahçe Katı", "Düz Giriş (Zemin)"),
        "1": ("Yüksek Giriş",),
        "3": ("Ara Kat",),
        "4": ("En Üst Kat",),
        "5": ("Çatı Katı",),
    },
    "furnished": {
        "Eşyalı": ("Eşyalı",),
        "Eşyalı Değil": (
            "Eşyalı Değil",
            "Eşyasız",
            NO_INFORMATION,
            "Belirtilmemiş",
            "Boş",
        ),
    },
    "deed_status": {
        "Kat Mülkiyeti": ("Kat Mülkiyeti",),
        "Kat İrtifakı": ("Kat İrtifakı",),
        "Yabancıdan": ("Yabancıdan",),
        "Tapu Yok": ("Tapu Yok", "Tapu Kaydı Yok", "Belirtilmemiş"),
        "Müstakil Tapu": ("Müstakil Tapulu",),
        "Hisseli Tapu": ("Hisseli Tapu", "Arsa Tapulu"),
    },
    "credit_eligible": {
        "Krediye Uygun": ("Krediye Uygun", "Uygun"),
        "Krediye Uygun Değil": ("Krediye Uygun Değil", "Uygun Değil", "Uygun değil"),
    },
}
